"""Words of raw text as 64-bit hashes, computed for whole blocks at once.

A word is a run of bytes other than space and ``\\t``-``\\r``; A-Z is lowered
first unless asked otherwise.  Texts are UTF-8 bytes; a null text is empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
"""Bytes of text that are hashed together."""

_BASE = 0x9E3779B97F4A7C15


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2**64."""
    if size in _tables:
        return _tables[size]
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    _tables.clear()
    _tables[size] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _tables[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Hashes of all words of some texts; text i has ``starts[i]:starts[i+1]``.

    ``tails`` holds the last two bytes of each word.
    """

    hashes: np.ndarray
    tails: np.ndarray
    starts: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of ``width`` words within a text, and their starts by text."""
        sizes = np.diff(self.starts)
        fit = np.maximum(sizes - width + 1, 0)
        first = np.repeat(self.starts[:-1] - (np.cumsum(fit) - fit), fit) + np.arange(fit.sum())
        total = np.zeros(len(first), np.uint64)
        for k in range(width):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hashes[first + k]
        return mix(total), np.concatenate(([0], np.cumsum(fit)))


def spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word."""
    raw = np.frombuffer(data, np.uint8)
    up, down = powers(max(2 * BLOCK, 1 << len(data).bit_length()))
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = (raw == 32) | (raw - np.uint8(9) < 5)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    first, end = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[first]) * down[first]), first, end


def _hash(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    hashes, first, end = spans(data)
    tails = raw[end - 1].astype(np.uint16)
    tails[end - first > 1] |= raw[(end - 2)[end - first > 1]].astype(np.uint16) << 8
    return hashes, tails, first


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about one block that end between words."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            cut = max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end))
            if cut <= start:
                later = [x for x in (text.find(b" ", end), text.find(b"\n", end)) if x >= 0]
                cut = min(later, default=len(text))
            end = cut
        yield text[start:end]
        start = max(end, start + 1)


def joined_blocks(texts: list[bytes | None]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """The texts joined in blocks of about ``BLOCK`` bytes: the data, where each
    part of a text begins in it, and which text that is.  No word is cut."""
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for part in _pieces(text or b""):
            if parts and size + len(part) > BLOCK:
                yield b"\n".join(parts), np.cumsum([0, *(len(x) + 1 for x in parts[:-1])]), np.array(owners)
                parts, owners, size = [], [], 0
            parts.append(part)
            owners.append(i)
            size += len(part) + 1
    if parts:
        yield b"\n".join(parts), np.cumsum([0, *(len(x) + 1 for x in parts[:-1])]), np.array(owners)


def words(texts: list[bytes | None], lower: bool = True) -> Words:
    """Hash every word of the texts, about a block at a time."""
    hashes, tails, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], np.zeros(len(texts) + 1, np.int64)
    at = 0
    while at < len(texts):
        if len(texts[at] or b"") > BLOCK:
            for piece in _pieces(texts[at]):
                h, t, _ = _hash(piece.lower() if lower else piece)
                hashes.append(h)
                tails.append(t)
                counts[at + 1] += len(h)
            at += 1
            continue
        group, size = [], 0
        while at + len(group) < len(texts) and size + len(texts[at + len(group)] or b"") <= BLOCK:
            group.append(texts[at + len(group)] or b"")
            size += len(group[-1]) + 1
        data = b"\n".join(group)
        h, t, first = _hash(data.lower() if lower else data)
        ends = np.cumsum([len(x) + 1 for x in group])
        counts[at + 1 : at + 1 + len(group)] = np.diff(np.searchsorted(first, ends), prepend=0)
        hashes.append(h)
        tails.append(t)
        at += len(group)
    return Words(np.concatenate(hashes), np.concatenate(tails), np.cumsum(counts))


def groups(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``size`` bytes of text."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


class Counted:
    """Distinct pieces of texts and how often they occur, collected over blocks.

    Pieces with equal hashes are equal.  Only about ``most`` of them are held
    before they are merged and passed on, so one can come out several times.
    """

    def __init__(self, kind: pa.DataType, least: int = 1, most: int = 1 << 18):
        self.kind, self.least, self.most = kind, least, most
        self.held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

    def add(self, joined: str | bytes, hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
        distinct, at, times = np.unique(hashes, return_index=True, return_counts=True)
        pieces = [joined[a:b] for a, b in zip(first[at].tolist(), end[at].tolist(), strict=True)]
        self.held.append((distinct, times, pa.array(pieces, self.kind)))
        if sum(len(x[0]) for x in self.held) > self.most:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """All that is held: rows (piece, times) of pieces met at least ``least`` times."""
        if not self.held:
            return
        _, at, group = np.unique(np.concatenate([x[0] for x in self.held]), return_index=True, return_inverse=True)
        times = np.bincount(group, np.concatenate([x[1] for x in self.held]), len(at)).astype(np.int64)
        keep = times >= self.least
        pieces = pa.concat_arrays([x[2] for x in self.held]).take(pa.array(at[keep]))
        self.held = []
        yield pa.RecordBatch.from_arrays([pieces, pa.array(times[keep])], ["piece", "times"])


def held_out(ids: list, modulus: int) -> np.ndarray:
    """Whether crc32 of each id as text leaves remainder 2; a null id is not held out."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % modulus == 2 for i in ids], bool)
