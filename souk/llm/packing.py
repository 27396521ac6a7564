"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut.  The pieces are then placed longest
first, each into the smallest gap that holds it.  Pieces of one length are
interchangeable, and so are gaps of one size, so the work goes in bulk rounds,
one for each length: find the next larger gap size, match pieces and gaps in
rank order, and update the gaps.  The rounds need only the number of pieces of
each length; every piece then finds its place from its rank, in parallel.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import most_frequent, stored
from souk.llm.texts import Counted, groups, joined_blocks, spans

KEPT_WORDS = 1 << 20
"""Words whose token ids travel to the tasks: about 30 MB at most."""
PROBE = "Plain words, naïve größe; ça señor: слово! Why?"


def _plain(word: str) -> str | None:
    """A word of letters and closing marks, in lower case and with a space
    between the two; None for any other word.

    Letters beyond ASCII must be Latin, Greek or Cyrillic, small and composed,
    so that no rule of lower-casing or composition can change them.
    """
    stem = word.rstrip(".,;:!?")
    if not stem.isalpha():
        return None
    if stem.isascii():
        stem = stem.lower()
    elif max(stem) >= "\u0530" or stem != stem.lower() or not unicodedata.is_normalized("NFC", stem):
        return None
    return f"{stem} {word[len(stem):]}" if len(stem) < len(word) else stem


@dataclass
class WordTable:
    """Token ids of words: word i, by ascending hash, has ``ids[ends[i]:ends[i + 1]]``."""

    hashes: np.ndarray
    ids: np.ndarray
    ends: np.ndarray


def _gathered(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[first:first + size]`` one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordIds:
    """Token ids of whole texts, for a tokenizer that never joins words.

    Its tokens end at white space, so each distinct word is encoded once.  Words
    of the given table are looked up, many at a time; others are encoded here.  If
    the tokenizer ignores case and parts letters from marks, plain words skip its
    costly normalisation and go straight to its vocabulary.
    """

    def __init__(self, tokenizer: str, table: WordTable | None = None):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.direct = Tokenizer(self.tokenizer.model)
        self.direct.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        mark = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        probe = PROBE.split()
        self.has_plain = bool(mark) and self._encode_plain([_plain(x) or x for x in probe])[0].tolist() == [i for x in self._encode_each(probe) for i in x]
        self.table = table or WordTable(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; a word is one or two parts."""
        ids = np.array(self.direct.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        parts = np.cumsum([1 + (" " in x) for x in words])
        return ids, np.diff(np.flatnonzero(self.closes[ids])[parts - 1], prepend=-1)

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in their order, and how many each has."""
        texts = [x.decode("utf-8", "replace") for x in words]
        simple = [_plain(x) if self.has_plain else None for x in texts]
        is_plain = np.array([x is not None for x in simple], bool)
        ids, sizes = [np.zeros(0, np.uint32)], np.zeros(len(words), np.int64)
        if is_plain.any():
            found, sizes[is_plain] = self._encode_plain([x for x in simple if x is not None])
            ids.append(found)
        if not is_plain.all():
            each = self._encode_each([t for t, x in zip(texts, simple, strict=True) if x is None])
            sizes[~is_plain] = [len(x) for x in each]
            ids.append(np.fromiter((i for x in each for i in x), np.uint32))
        first = np.zeros(len(words), np.int64)
        order = np.concatenate((np.flatnonzero(is_plain), np.flatnonzero(~is_plain)))
        first[order] = np.cumsum(sizes[order]) - sizes[order]
        return _gathered(np.concatenate(ids), first, sizes), sizes

    def _block(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words of a block, and each word's place and number of ids."""
        hashes, first, end = spans(data)
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.table.hashes, distinct)
        hit = np.zeros(len(distinct), bool)
        inside = place < len(self.table.hashes)
        hit[inside] = self.table.hashes[place[inside]] == distinct[inside]
        sizes = np.zeros(len(distinct), np.int64)
        begin = self.table.ends[place[hit]]
        sizes[hit] = self.table.ends[place[hit] + 1] - begin
        known = _gathered(self.table.ids, begin, sizes[hit])
        new, sizes[~hit] = self.of_words([data[a:b] for a, b in zip(first[at[~hit]].tolist(), end[at[~hit]].tolist(), strict=True)])
        start = np.zeros(len(distinct), np.int64)
        start[hit] = np.cumsum(sizes[hit]) - sizes[hit]
        start[~hit] = len(known) + np.cumsum(sizes[~hit]) - sizes[~hit]
        return _gathered(np.concatenate((known, new)), start[word], sizes[word]), first, sizes[word]

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with id 0 after each text, and where each text starts."""
        ids, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for data, bounds, owners in joined_blocks(texts):
            found, first, sizes = self._block(data)
            ids.append(found)
            counts += np.bincount(owners[np.searchsorted(bounds, first, "right") - 1], sizes, len(texts)).astype(np.int64)
        ends = np.cumsum(counts)
        return np.insert(np.concatenate(ids), ends, 0), np.concatenate(([0], ends + np.arange(1, len(texts) + 1)))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that a task meets more than once, and how often."""
    counted = Counted(pa.binary(), least=2)
    for batch in groups(batches):
        for data, _, _ in joined_blocks(batch.column("text").to_pylist()):
            yield from counted.add(data, *spans(data))
    yield from counted.rest()


def _encoded(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the machine's cores
        encoder = WordIds(tokenizer)
        for batch in groups(batches, "piece"):
            words = batch.column("piece").to_pylist()
            ids, sizes = encoder.of_words(words)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans(b" ".join(words))[0].view(np.int64)), pa.array([raw[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["word", "ids"],
            )

    return run


def frequent_words(source: DataFrame, tokenizer: str, most: int = KEPT_WORDS) -> WordTable:
    """The token ids of the most frequent words, at most ``most``.

    They only save the tasks work: a word that isn't among them is encoded where
    it is met.
    """
    counted = stored(source.select("text").mapInArrow(_words, "piece binary, times long").groupBy("piece").agg(F.sum("times").alias("times")), "words")
    found = most_frequent(counted, most).select("piece").mapInArrow(_encoded(tokenizer), "word long, ids binary").toArrow()
    hashes, ids = found["word"].to_numpy().view(np.uint64), found["ids"].combine_chunks()
    order = np.argsort(hashes)
    sizes = pa.compute.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    raw = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
    return WordTable(hashes[order], _gathered(raw, (np.cumsum(sizes) - sizes)[order], sizes[order]), np.concatenate(([0], np.cumsum(sizes[order]))))


def _cut(tokenizer: str, table: WordTable, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the machine's cores
        encoder, shard = WordIds(tokenizer, table), TaskContext.get().partitionId()
        placed = np.zeros(size + 1, np.int64)
        for batch in groups(batches):
            ids, starts = encoder.encode(batch.column("text").to_pylist())
            counts = -(-np.diff(starts) // size)
            document = np.repeat(np.arange(batch.num_rows), counts)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * size
            length = np.minimum(np.diff(starts)[document] - start, size)
            raw = memoryview(ids.astype("<u4").tobytes())
            begin = (starts[document] + start) * 4
            sums = [zlib.crc32(raw[b : b + 4 * n]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            among = np.bincount(length, minlength=size + 1)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(among) - among, among)
            rank += placed[length]
            placed += among
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), *map(pa.array, (piece.astype(np.int32), start, length, np.array(sums, np.int64), np.full(len(piece), shard), rank))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"],
            )

    return run


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns runs (length, first rank, first sequence, offset): the pieces of a
    length from that rank on go to consecutive sequences, at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: ranges (first sequence, number)
    sizes: list[int] = []
    runs, sequences = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not gaps.setdefault(gap, []):
                insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
                take = min(left, number)
                leave(gap, first + take, number - take)
            else:
                gap, first, take = size, sequences, -(-left // (size // length))
                sequences += take
            runs.append((length, rank, first, size - gap))
            leave(gap - length, first, take)
            rank, left = rank + take, left - take
    return runs


def _place(runs: list[tuple[int, int, int, int]]):
    length, rank, first, offset = np.array(sorted(runs) or [(0, 0, 0, 0)], np.int64).T
    keys = (length << 48) + rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column("nth").to_numpy(zero_copy_only=False) + batch.column("before").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, (batch.column("length").to_numpy(zero_copy_only=False) << 48) + nth, "right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first[at] + nth - rank[at]), pa.array(offset[at])], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Pack rows (doc_id, text) into sequences of at most ``size`` tokens.

    A document is its token ids and then id 0; a null or empty text is id 0
    alone.  Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Repeated rows are packed as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long"
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    pieces = stored(source.mapInArrow(_cut(tokenizer, frequent_words(source, tokenizer), size), f"{kinds}, shard long, nth long"), "pieces")
    counts = stored(pieces.groupBy("length", "shard").agg(F.count("*").alias("n")), "piece-counts")
    runs = best_fit({row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["length", "shard"]).mapInArrow(_place(runs), f"{kinds}, sequence_id long, offset long")
