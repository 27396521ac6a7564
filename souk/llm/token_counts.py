"""Token counts of texts for byte-level BPE tokenizers, without their token ids.

Such a tokenizer first cuts a text into short pieces (a word with the space
before it, a number, marks, white space) and then encodes each on its own.  So
every distinct piece of the corpus is encoded once, for its number of tokens.
A text's count is the sum over its pieces.  The numbers of the most frequent
pieces, a table of bounded size, travel to the tasks that read the texts; other
pieces are joined with their numbers, and none of them is frequent enough to
burden one task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import most_frequent, stored
from souk.llm.texts import BLOCK, Counted, groups, mix, powers

FREQUENT = 1 << 19
"""Pieces whose numbers of tokens travel to the tasks: 8 MB at most."""
SPACE, LETTER, NUMBER, MARK = range(4)
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def _kinds() -> np.ndarray:
    """Kind of each code point, by the tokenizer library's own character tables."""
    from tokenizers import Regex, pre_tokenizers

    points = np.concatenate((np.arange(0xD800), np.arange(0xE000, 0x110000))).astype("<u4")
    every, kinds = points.tobytes().decode("utf-32-le"), np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for _, (a, b) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            kinds[points[a:b]] = kind
    return kinds


@dataclass
class Pieces:
    """Pieces of some texts: hashes, places in ``joined``, and the text of each."""

    joined: str
    hashes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    specials: np.ndarray

    def piece(self, i: int) -> str:
        return self.joined[self.starts[i] : self.starts[i + 1]]


def _hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    up, down = powers(max(2 * BLOCK, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mix((sums[starts[1:]] - sums[starts[:-1]]) * down[starts[:-1]])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Splitter:
    """Cuts texts into the pieces that a byte-level tokenizer encodes one by one.

    A piece is an English contraction (``'s``), letters, digits or marks with the
    space before them, or white space; white space before a word leaves it its last
    character.  Special strings of the tokenizer are cut out first.
    """

    def __init__(self, specials: list[str]):
        self.kinds = _kinds()
        self.specials = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts of about one block, cut where a piece begins."""
        start = 0
        while len(text) - start > BLOCK and (cut := _BETWEEN.search(text, start + BLOCK)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def blocks(self, texts: list[str]) -> Iterator[Pieces]:
        """The pieces of all texts, about a block at a time."""
        parts, owners, size, special = [], [], 0, np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            apart = [text]
            if self.specials and self.specials.search(text):
                apart = self.specials.split(text)
                special[i] = len(apart) - 1
            for part in (x for a in apart for x in self._parts(a)):
                if parts and size + len(part) > BLOCK:
                    yield self._cut(parts, owners, special)
                    parts, owners, size, special = [], [], 0, np.zeros(len(texts), np.int64)
                parts.append(part)
                owners.append(i)
                size += len(part)
        yield self._cut(parts, owners, special)

    def _cut(self, parts: list[str], owners: list[int], special: np.ndarray) -> Pieces:
        joined = "".join(parts)
        codes = _codes(joined)
        bounds = np.cumsum([0, *map(len, parts)])
        kinds = self.kinds[codes]
        edge = np.zeros(len(codes) + 3, bool)  # where a text begins or ends
        edge[bounds] = edge[len(codes) :] = True
        begins = edge[: len(codes) + 1].copy()
        begins[1:-1] |= kinds[1:] != kinds[:-1]
        # The last white space before a word is its own piece, or part of the word's if a space.
        word = np.flatnonzero(begins[1:-1] & ~edge[1 : len(codes)] & (kinds[:-1] == SPACE)) + 1
        begins[word - 1] = True
        begins[word[codes[word - 1] == 32]] = False
        # A contraction is a piece if its apostrophe begins one.
        padded = np.append(codes, np.zeros(3, codes.dtype))
        quote = np.flatnonzero((codes == ord("'")) & begins[:-1])
        quote = quote[~edge[quote + 1]]
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, _codes("stmd"))
        long = ~edge[quote + 2] & (((two == ord("e")) & np.isin(one, _codes("rv"))) | ((one == ord("l")) & (two == ord("l"))))
        begins[quote[short | long] + 1] = False
        begins[quote[short] + 2] = begins[quote[long] + 3] = True
        starts = np.flatnonzero(begins)
        if not len(codes):
            starts = np.zeros(1, np.int64)
        owner = np.array(owners, np.int64)[np.searchsorted(bounds, starts[:-1], "right") - 1] if owners else np.zeros(0, np.int64)
        return Pieces(joined, _hashes(codes, starts), starts, owner, special)


def _decoded(batch: pa.RecordBatch) -> list[str]:
    return [(x or b"").decode("utf-8", "replace") for x in batch.column("text").to_pylist()]


def _distinct(specials: list[str]):
    """Distinct pieces and how often a task's texts hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counted = Splitter(specials), Counted(pa.string())
        for batch in groups(batches):
            for found in splitter.blocks(_decoded(batch)):
                yield from counted.add(found.joined, found.hashes, found.starts[:-1], found.starts[1:])
        yield from counted.rest()

    return run


def _encoded(tokenizer: str):
    """The number of tokens of each distinct piece, by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the machine's cores
        encoder = Tokenizer.from_str(tokenizer)
        for batch in groups(batches, "piece", BLOCK // 4):
            pieces = batch.column("piece").to_pylist()
            tokens = [len(x) for x in encoder.encode_batch_fast(pieces, add_special_tokens=False)]
            hashes = _hashes(_codes("".join(pieces)), np.cumsum([0, *map(len, pieces)]))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(tokens, pa.int64()), batch.column("times")], ["piece", "tokens", "times"])

    return run


def _summed(specials: list[str], hashes: np.ndarray, tokens: np.ndarray):
    """Tokens of each text's frequent pieces, and how often it holds each other piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(specials)
        for batch in groups(batches):
            known = np.zeros(batch.num_rows, np.int64)
            owners, pieces, times = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for found in splitter.blocks(_decoded(batch)):
                distinct, piece = np.unique(found.hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, distinct), max(len(hashes) - 1, 0))
                hit = hashes[at] == distinct if len(hashes) else np.zeros(len(distinct), bool)
                each = np.where(hit, tokens[at] if len(hashes) else 0, 0)
                known += found.specials + np.bincount(found.owners, each[piece], batch.num_rows).astype(np.int64)
                rare = np.flatnonzero(~hit[piece])
                pairs, n = np.unique(found.owners[rare] * len(distinct) + piece[rare], return_counts=True)
                owners.append(pairs // max(len(distinct), 1))
                pieces.append(distinct[pairs % max(len(distinct), 1)])
                times.append(n)
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            bounds = pa.array(np.searchsorted(owner[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            rest = pa.StructArray.from_arrays([pa.array(np.concatenate(pieces)[order].view(np.int64)), pa.array(np.concatenate(times)[order])], ["piece", "times"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(known), pa.ListArray.from_arrays(bounds, rest)], ["doc_id", "n_bytes", "known", "rest"])

    return run


def _special_strings(tokenizer: str) -> list[str]:
    """Special strings of a tokenizer that cuts texts as ``Splitter`` does."""
    settings = json.loads(tokenizer)
    cut = settings.get("pre_tokenizer") or {}
    odd = [x for x in settings.get("added_tokens", []) if x["single_word"] or x["lstrip"] or x["rstrip"] or x["normalized"]]
    if settings.get("normalizer") or odd or (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) != ("ByteLevel", False, True):
        raise ValueError("not a plain byte-level tokenizer")
    return [x["content"] for x in settings.get("added_tokens", [])]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512, frequent: int = FREQUENT) -> DataFrame:
    """Number of tokens of every text, as the tokenizer's library gives it.

    Takes doc_id and text (other columns play no part) and the JSON file of a
    byte-level BPE tokenizer.  Returns doc_id, n_bytes, n_tokens and over_limit
    (more than ``limit`` tokens).  No begin or end tokens are added; special
    strings within a text count as one token each.  A null text is empty and has
    none.  Repeated rows are counted one by one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    specials = _special_strings(tokenizer)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    source = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    distinct = source.select("text").mapInArrow(_distinct(specials), "piece string, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    pieces = stored(distinct.mapInArrow(_encoded(tokenizer), "piece long, tokens long, times long"), "pieces")
    table = most_frequent(pieces, frequent).select("piece", "tokens").toArrow()
    hashes = table["piece"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    summed = source.mapInArrow(_summed(specials, hashes[order], table["tokens"].to_numpy()[order]), "doc_id long, n_bytes long, known long, rest array<struct<piece: long, times: long>>")
    counted = stored(summed.withColumn("row", F.monotonically_increasing_id()), "counted-texts")
    others = counted.select("row", F.explode("rest").alias("rest")).select("row", "rest.*").join(pieces.select("piece", "tokens"), "piece")
    added = others.groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("added"))
    total = F.col("known") + F.coalesce("added", F.lit(0))
    return counted.join(added, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
