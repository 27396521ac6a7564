"""Removal of lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 7
"""Words up to which a line may recur by chance."""
LEAST_RATIO = 1e-5
"""Share of a host's pages that a line of any length must exceed."""


def _lines(text: Column) -> Column:
    """Hashes and word counts of the distinct lines with content; surrounding spaces don't count."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    return F.array_distinct(F.transform(lines, lambda x: F.struct(F.xxhash64(F.trim(x)).alias("line"), F.size(F.split(F.trim(x), r"\s+")).alias("words"))))


def hashed_pages(documents: DataFrame, host: str = "source", copy: str | None = None) -> DataFrame:
    """The doc_id, if given, host, copy and ``found`` lines of each page, as hashes: all that
    ``repeated_lines`` needs, and far smaller than the texts."""
    ids = [c for c in documents.columns if c == "doc_id"]
    return documents.select(*ids, F.coalesce(F.col(host), F.lit("")).alias("host"), (F.col(copy) if copy else F.xxhash64("text")).alias("copy"), _lines(F.col("text")).alias("found"))


def boilerplate_lines(documents: DataFrame, host: str = "source", max_ratio: float = 0.05, min_pages: int = 3, copy: str | None = None) -> DataFrame:
    """The ``repeated_lines`` of documents with a ``text``."""
    return repeated_lines(hashed_pages(documents, host, copy), max_ratio, min_pages)


def repeated_lines(pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 3) -> DataFrame:
    """Lines on more than ``max_ratio`` of a host's pages, and on ``min_pages`` at least.

    The ratio halves with each word of a line above seven, since long lines don't
    recur by chance, but not below ``LEAST_RATIO``: on a very large host, a few
    pages with a common quotation are no boilerplate.  A page and its copies are one page to each other: what only
    they repeat is their content.  Copies have the same text, or the same value
    of the column ``copy``.  Returns host, copy and ``lines``, the hashes of the
    lines to drop there.  Pages without a host count as one host.
    """
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    lines = pages.select("host", "copy", F.explode_outer("found").alias("found")).select("host", "copy", "found.*").where("line is not null")
    of_copies = lines.groupBy("host", "line", "copy").agg(F.count("*").alias("own"), F.max("words").alias("words"))
    seen = of_copies.groupBy("host", "line").agg(F.sum("own").alias("n")).where(F.col("n") >= min_pages)
    ratio = F.greatest(max_ratio / F.pow(F.lit(2.0), F.greatest(F.col("words") - SHORT, F.lit(0))), F.lit(min(LEAST_RATIO, max_ratio)))
    least = ratio * F.col("pages")
    others = F.col("n") - F.col("own") + 1
    frequent = of_copies.join(seen, ["host", "line"]).join(totals, "host").where((others >= min_pages) & (others > least))
    return frequent.groupBy("host", "copy").agg(F.collect_list("line").alias("lines"))


def without_lines(text: Column, lines: Column) -> tuple[Column, Column]:
    """A text without the lines that have the given hashes, and how many went."""
    every = F.split(text, "\n")
    left = F.filter(every, lambda x: ~F.array_contains(lines, F.xxhash64(F.trim(x))) | (F.trim(x) == ""))
    return (
        F.when(lines.isNull(), text).otherwise(F.array_join(left, "\n")),
        F.when(lines.isNull() | text.isNull(), 0).otherwise(F.size(every) - F.size(left)),
    )


def drop_boilerplate(documents: DataFrame, host: str = "source", max_ratio: float = 0.05, min_pages: int = 3, copy: str | None = None) -> DataFrame:
    """Drop a host's boilerplate lines from the ``text`` of its pages.

    Returns the given columns with the new text, and ``dropped_lines``, which
    replaces a given column of that name.  Null texts stay null, blank lines stay,
    and a text whose lines all go is empty.
    """
    found = boilerplate_lines(documents, host, max_ratio, min_pages, copy)
    pages = documents.select(F.struct("*").alias("page"), F.coalesce(F.col(host), F.lit("")).alias("host"), (F.col(copy) if copy else F.xxhash64("text")).alias("copy"))
    text, dropped = without_lines(F.col("page")["text"], F.col("lines"))
    new = pages.join(found, ["host", "copy"], "left").select("page", text.alias("text"), dropped.alias("dropped"))
    kept = [F.col("text") if c == "text" else F.col("page")[c].alias(c) for c in documents.columns if c != "dropped_lines"]
    return new.select(*kept, F.col("dropped").alias("dropped_lines"))
