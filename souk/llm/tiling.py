"""Benchmark passages in documents, found by greedy string tiling.

Documents and test items that share a run of words (a seed) are joined.  For
each such pair the longest common runs are marked first and never overlap, as
in Running Karp-Rabin greedy string tiling.  The share of the item's words that
the tiles cover decides, so passages whose parts were put in another order are
found as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import bit_table, stored
from souk.llm.texts import Words, groups, words

FILTER_WORDS = 1 << 18
"""64-bit words of the seed filter: 2 MB, whatever the size of the benchmark."""
PAIRS = 1 << 20
"""Pairs of equal places that a comparison holds at once."""


def _slots(seeds: np.ndarray) -> list[np.ndarray]:
    return [(seeds >> np.uint64(s)) % np.uint64(FILTER_WORDS * 64) for s in (0, 20, 40)]


def _items(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            found = words(batch.column("text").to_pylist())
            seeds, starts = found.shingles(least)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id"),
                    pa.array([found.hashes[a:b].view(np.int64) for a, b in zip(found.starts, found.starts[1:])], pa.list_(pa.int64())),
                    pa.array([seeds[a:b].view(np.int64) for a, b in zip(starts, starts[1:])], pa.list_(pa.int64())),
                ],
                ["item_id", "item_words", "seeds"],
            )

    return run


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
        slots = np.concatenate(_slots(seeds))
        yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))], ["slot", "mask"])


def _candidates(table: np.ndarray, least: int):
    """Documents with seeds that pass the filter, as word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            found = words(batch.column("text").to_pylist())
            seeds, starts = found.shingles(least)
            hit = np.arange(len(seeds))
            for k in range(3):
                slot = _slots(seeds[hit])[k]
                hit = hit[(table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)]
            document = np.searchsorted(starts, hit, "right") - 1
            rows = np.unique(document)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    pa.array([found.hashes[found.starts[i] : found.starts[i + 1]].view(np.int64) for i in rows], pa.list_(pa.int64())),
                    pa.array([np.unique(seeds[hit[document == i]]).view(np.int64) for i in rows], pa.list_(pa.int64())),
                ],
                ["doc_id", "doc_words", "seeds"],
            )

    return run


def _common_runs(document: np.ndarray, item: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts in the document and the item, and lengths, of the longest common runs.

    A run starts at a pair of equal places after different words and ends before
    different words.  Pairs are looked at in blocks, so a text that repeats itself
    takes time, but no more memory than it has runs.
    """
    seeds, of_item = (Words(x.view(np.uint64), x, np.array([0, len(x)])).shingles(least)[0] for x in (document, item))
    order = np.argsort(of_item, kind="stable")
    first = np.searchsorted(of_item[order], seeds)
    times = np.searchsorted(of_item[order], seeds, "right") - first
    at = np.flatnonzero(times)
    starts, ends = [], []
    for block in np.split(at, np.flatnonzero(np.diff(np.cumsum(times[at]) // PAIRS)) + 1):
        n = times[block]
        i = np.repeat(block, n)
        j = order[np.repeat(first[block] - np.cumsum(n) + n, n) + np.arange(len(i))]
        opens = (i == 0) | (j == 0) | (document[i - 1] != item[j - 1])
        after_i, after_j = i + least, j + least
        closes = (after_i == len(document)) | (after_j == len(item)) | (document[after_i % len(document)] != item[after_j % len(item)])
        starts.append(np.stack((i[opens], j[opens])))
        ends.append(np.stack((i[closes], j[closes])))
    # Along a diagonal, starts and ends take turns.
    (i, j), (last, last_j) = (np.concatenate(x, axis=1) for x in (starts, ends))
    by_start, by_end = np.lexsort((i, i - j)), np.lexsort((last, last - last_j))
    return i[by_start], j[by_start], last[by_end] - i[by_start] + least


def tiles(document: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in document, start in item, length), longest first.

    Ties go to the earliest place in the document, then in the item.
    """
    if min(len(document), len(item)) < least:
        return []
    starts, item_starts, sizes = _common_runs(document, item, least)
    order = np.lexsort((item_starts, starts, -sizes))
    whole = ((-int(sizes[k]), int(starts[k]), int(item_starts[k])) for k in order)
    free_a, free_b, out = np.ones(len(document), bool), np.ones(len(item), bool), []
    parts: list[tuple[int, int, int]] = []
    following, left = next(whole, None), len(item)
    while left >= least and (following or parts):
        if parts and (following is None or parts[0] < following):
            size, i, j = heapq.heappop(parts)
        else:
            (size, i, j), following = following, next(whole, None)
        free = free_a[i : i - size] & free_b[j : j - size]
        if free.all():
            free_a[i : i - size] = free_b[j : j - size] = False
            left += size
            out.append((i, j, -size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.view(np.int8), [0]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= least:
                heapq.heappush(parts, (a - b, i + a, j + a))
    return out


def _tile(least: int, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                document, item = (batch.column(c)[k].values.to_numpy() for c in ("doc_words", "item_words"))
                found = tiles(document, item, least)
                covered = sum(x[2] for x in found)
                if covered >= coverage * len(item):
                    rows.append((k, covered, len(found), covered / len(item), min(x[0] for x in found)))
            take = pa.array([x[0] for x in rows], pa.int64())
            kinds = (pa.int64(), pa.int32(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("item_id").take(take), *[pa.array([x[i + 1] for x in rows], kind) for i, kind in enumerate(kinds)]],
                ["doc_id", "item_id", "covered_words", "tiles", "coverage", "first_word"],
            )

    return run


def _rare_seeds(seeds: DataFrame, found: DataFrame, least: int, coverage: float) -> DataFrame:
    """(item_row, seed) without each item's most frequent seeds.

    Tiles that cover an item well enough hold at least ``coverage / least`` seeds
    for each of its words.  So many, less one, can go without losing a match, and
    a phrase that most documents share rarely pairs them all with its items.
    """
    frequency = found.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("documents"))
    places = seeds.groupBy("item_row", "seed").agg(F.count("*").alias("places"), F.first("size").alias("size"))
    so_far = F.sum("places").over(Window.partitionBy("item_row").orderBy(F.desc("documents"), "seed"))
    ranked = places.join(frequency, "seed").withColumn("so_far", so_far)
    return ranked.where(F.col("so_far") >= F.col("size") * (coverage / least) * (1 - 1e-9)).select("item_row", "seed")


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, item_id, covered_words, tiles, coverage and first_word (where the
    first tile begins in the document) for each pair whose tiles of ``least``
    words or more cover ``coverage`` of the item's words.  Null texts and items
    of fewer than ``least`` words match nothing; of repeated rows one pair is left.
    """
    read = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(_items(least), "item_id long, item_words array<long>, seeds array<long>")
    items = stored(read.withColumn("item_row", F.monotonically_increasing_id()), "items")
    seeds = items.select("item_row", F.size("item_words").alias("size"), F.explode("seeds").alias("seed"))
    table = bit_table(seeds.select("seed").mapInArrow(_filter_bits, "slot long, mask long"), FILTER_WORDS)
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = stored(source.mapInArrow(_candidates(table, least), "doc_id long, doc_words array<long>, seeds array<long>").withColumn("row", F.monotonically_increasing_id()), "candidates")
    pairs = found.select("row", F.explode("seeds").alias("seed")).join(_rare_seeds(seeds, found, least, coverage), "seed").select("row", "item_row").distinct()
    both = found.select("row", "doc_id", "doc_words").join(pairs, "row").join(items.select("item_row", "item_id", "item_words"), "item_row")
    leaks = both.select("doc_id", "item_id", "doc_words", "item_words").mapInArrow(_tile(least, coverage), "doc_id long, item_id long, covered_words long, tiles int, coverage double, first_word long")
    return leaks.dropDuplicates(["doc_id", "item_id"])
