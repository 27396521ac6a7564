"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source folder) and works on all that the stage
before it kept.  ``run`` writes every stage's result to the shared work folder
and reads it back, so a lost executor never sends the work back to the start.

Documents have doc_id, text, lang, source and n_chars.  Rows without doc_id
are dropped at the first stage, because no later decision could name them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import boilerplate, language_id, near_duplicates, packing, queries, tiling
from souk.llm.storage import stored, told_apart, without

LEAST_COVERAGE = 0.3
"""Share of a text's letter sequences that its language must know."""


def _only(docs: DataFrame, judged: DataFrame, good: Column) -> DataFrame:
    """Documents of which a row in ``judged`` is good.  Each document has a row there,
    so the ids that go are enough, and the texts of most others stay in place."""
    of_ids = judged.groupBy("doc_id").agg(F.max(F.coalesce(good, F.lit(False))).alias("good"))
    return without(docs.where("doc_id is not null"), stored(of_ids.where("not good").select("doc_id"), "dropped-ids"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep texts of a language that the labelled documents teach; null texts,
    texts without letters and texts that no language explains go."""
    found = language_id.identify_languages(docs)
    return _only(docs, found, (F.col("lang_pred") != "und") & (F.col("coverage") >= LEAST_COVERAGE))


def _lines_by_document(pages: DataFrame) -> DataFrame:
    """(doc_id, lines): hashes of the boilerplate lines that each page loses."""
    named = pages.select("doc_id", "host", "copy").join(boilerplate.repeated_lines(pages), ["host", "copy"])
    return named.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop each source's boilerplate lines.

    Near copies of a page count as one page to each other, so what they share
    stays and the next stage keeps one of them whole.  Only pages that would lose
    lines are compared.  A text of nothing but boilerplate stays as it was.
    Lines are counted by their hashes, and texts that lose none stay in place."""
    pages = stored(boilerplate.hashed_pages(docs), "hashed-pages")
    affected = stored(_lines_by_document(pages).select("doc_id"), "affected-ids")
    losing = stored(told_apart(docs.select("doc_id", "text"), affected)[0].join(affected, "doc_id", "left_semi"), "losing-pages")
    grouped = stored(near_duplicates.near_duplicates(losing).groupBy("doc_id").agg(F.min("component_id").alias("group")), "near-copies")
    marked = pages.join(grouped, "doc_id", "left").select("doc_id", "host", F.coalesce("group", "copy").alias("copy"), "found")
    lines = stored(_lines_by_document(marked), "lines-to-drop").select(F.col("doc_id").alias("of"), F.col("lines").alias("lines"))
    near, far = told_apart(docs, lines.select(F.col("of").alias("doc_id")))
    whole = near.select(F.struct("*").alias("page")).join(lines, F.col("page")["doc_id"] == F.col("of"), "left")
    text, dropped = boilerplate.without_lines(F.col("page")["text"], F.col("lines"))
    new = whole.select("page", F.when((dropped > 0) & text.rlike(r"\S"), text).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return far.unionByName(new.select(*[F.coalesce(changed[c], F.col("page")[c]).alias(c) if c in changed else F.col("page")[c].alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of five-word runs,
    and one row of each document."""
    kept = _only(docs, near_duplicates.near_duplicates(docs), F.col("kept"))
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    near, far = told_apart(kept, repeated)
    return far.unionByName(near.dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = stored(tiling.find_leaks(docs, queries.read(spark, source, "benchmark")).select("doc_id"), "leaking-ids")
    return without(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Places of all remaining documents in sequences of 2048 tokens."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents below a source folder."""
    docs = queries.read(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
