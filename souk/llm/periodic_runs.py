"""Runs of words that repeat with a fixed period, as broken pages and generators leave.

A word of a qualifying run occurs at least three times in it.  So a stretch of
words is split at every word that occurs less often within the stretch, and its
parts are split again by their own counts, until nothing changes.  Few stretches
of ordinary text survive.  These are scanned for lags: a place in a run of
period q repeats its next words exactly q places later.  Runs of long periods are
found by comparing longer sequences of words, twice as long in each pass, so the
scan takes time in proportion to n log n even for a text that survives whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.texts import groups, mix, words

LEAST_WORDS, LEAST_REPEATS = 24, 3
_FIRST = 16
"""Words compared in the first pass, which finds the periods up to this number.

A run of period q has at least max(24 - q, 2 * q) places whose word recurs q
places later; that is never below 16."""


def _parts(at: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Number the stretches of consecutive places within each part."""
    if not len(at):
        return part
    return np.concatenate(([0], np.cumsum((np.diff(at) != 1) | (np.diff(part) != 0))))


def _long_enough(at: np.ndarray, part: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    keep = np.bincount(part, minlength=1)[part] >= least
    return at[keep], part[keep]


def frequent_parts(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that can belong to a run, and the part of a text that each is in."""
    at, part = _long_enough(np.arange(len(hashes)), text, LEAST_WORDS)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at):
        part = _parts(at, part)
        _, word, counts = np.unique(mix(hashes[at] + mix(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        often = counts[word] >= LEAST_REPEATS
        split = np.zeros(part[-1] + 1, bool)
        split[part[~often]] = True
        stable = ~split[part]
        done.append((at[stable], text[at[stable]]))
        keep = often & ~stable
        at, part = _long_enough(at[keep], _parts(at[keep], part[keep]), LEAST_WORDS)
    at = np.sort(np.concatenate([x[0] for x in done])) if done else at
    return at, _parts(at, text[at])


def find_runs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows (text, first word, length, period) of all maximal runs, in this order.

    ``hashes`` are the words of all texts; text i has ``starts[i]:starts[i+1]``.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at, part = frequent_parts(hashes, text)
    grams, width, least = hashes[at], 1, 1
    found = [np.zeros((0, 4), np.int64)]
    while len(at):
        ends = np.cumsum(np.bincount(part))[part]
        while width < _FIRST or least > width:
            longer = np.zeros_like(grams)
            longer[:-width] = mix(grams[:-width] * np.uint64(0xD6E8FEB86659FD93) + grams[width:])
            grams, width = longer, 2 * width
        whole = np.flatnonzero(np.arange(len(at)) + width <= ends)
        key = mix(grams[whole] + mix(part[whole].astype(np.uint64)))
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(np.diff(key[order].view(np.int64)) == 0)
        lag = np.zeros(len(at) + 1, np.int64)
        lag[whole[order[same]]] = whole[order[same + 1]] - whole[order[same]]
        lag[(lag < least) | (lag > width)] = 0
        edge = np.flatnonzero((np.diff(lag, prepend=0) != 0) | np.append(np.diff(part, prepend=-1) != 0, True))
        first, last = edge[:-1][lag[edge[:-1]] > 0], edge[1:][lag[edge[:-1]] > 0]
        period = lag[first]
        length = last - first + width - 1 + period
        good = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        place = at[first[good]]
        found.append(np.column_stack((text[place], place - starts[text[place]], length[good], period[good])))
        least = width + 1
        room = np.bincount(part)[part] >= LEAST_REPEATS * least
        at, part, grams = at[room], part[room], grams[room]
        part = _parts(at, part)
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    parts = text.split()
    if len(runs):
        steps = np.zeros(len(parts) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        parts = [parts[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(parts)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches):
        texts = [x or b"" for x in batch.column("text").to_pylist()]
        found = words(texts, lower=False)
        rows = find_runs(found.hashes, found.starts)
        bounds = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
        runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(rows[:, k])) for k in (1, 2, 3)], fields=list(_RUN))
        left = [_collapsed(x, rows[a:b, 1:]) for x, a, b in zip(texts, bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(found.starts)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs), pa.array(left, pa.binary())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each text, and the text without the repeats.

    Takes doc_id and text; other columns play no part.  A run is a longest stretch
    of words in which words ``period`` places apart are equal, with the smallest
    such period, at least 24 words and at least three periods long.  Words are
    runs of characters other than space and ``\\t``-``\\r``, compared exactly.

    Returns doc_id, n_words, runs (start, length and period in words, by start and
    period) and collapsed: the words joined by one space, without those that a run
    holds after its first period.  A null text has no words.  Repeated rows give
    repeated results.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = source.mapInArrow(_search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(found: DataFrame) -> DataFrame:
    """One row per text of ``periodic_runs``: n_runs; start, length, period and
    exponent_milli (1000 * length / period) of the run with most repeats, the
    first among equals; and SHA-256 digests of all runs and of the collapsed text."""
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    kind = "struct<start: long, length: long, period: long>"
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.aggregate("runs", F.lit(None).cast(kind), more).alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
