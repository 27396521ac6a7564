"""Fill-in-the-middle training texts.

A text is cut at two places between its words into a prefix, a middle and a
suffix, and written in another order with marks between the parts, so that a
model learns to write the middle last.  Whole batches are moved at once: each
part of a text is shifted by one distance, the differences between neighbouring
distances are noted where the parts begin, their running sum is the shift of
every byte, and one scatter writes the batch.  The inverse gather restores the
texts from the result alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.texts import groups

MARKS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}
"""What stands before the prefix, the suffix and the middle; all of one length."""
_MARK = 3
_ORDERS = {"psm": "PSM", "spm": "SPM"}


def _draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))


def _shifts(places: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """The distance of each of ``size`` bytes, where ``distances[i]`` holds from
    ``places[i]`` on; of several at one place the last holds."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, places, np.diff(distances, prepend=0))
    return np.cumsum(steps[:-1])


def _joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins and the last ends."""
    data = b"".join(x or b"" for x in texts)
    return np.frombuffer(data, np.uint8), np.cumsum([0, *(len(x or b"") for x in texts)])


def _strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of all words, the first one by text, and the number of units by text.

    A unit is a word with the white space before it; white space at the end of a
    text is a unit of its own.
    """
    space = np.ones(len(data) + 1, bool)
    space[:-1] = (data == 32) | (data - np.uint8(9) < 5)
    closes = space[1:].copy()
    closes[starts[1:][np.diff(starts) > 0] - 1] = True
    ends = np.flatnonzero(~space[:-1] & closes) + 1
    first = np.searchsorted(ends, starts, "right")
    trailing = (np.diff(starts) > 0) & space[np.maximum(starts[1:] - 1, 0)]
    return ends, first, np.diff(first) + trailing


def _rearrange(seed: int, rate: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            texts = batch.column("text").to_pylist()
            data, starts = _joined(texts)
            ends, first, n = _units(data, starts)
            draws = np.array([_draws(seed, i) for i in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
            marked = np.array([any(m in (x or b"") for m in MARKS.values()) for x in texts], bool)
            plain = (np.diff(starts) == 0) | marked | (draws[:, 2] % 100 >= rate)
            suffix = draws[:, 3] % 100 < suffix_first
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            after = np.append(ends, 0)[np.minimum(first[:-1, None] + cuts - 1, len(ends))]
            places = np.where(cuts == 0, starts[:-1, None], np.where(cuts > np.diff(first)[:, None], starts[1:, None], after))
            places[plain] = starts[1:][plain, None]
            begin = np.column_stack((starts[:-1], places[:, 1], places[:, 0]))  # prefix, suffix, middle
            size = np.column_stack((places[:, 0], starts[1:], places[:, 1])) - begin
            out = np.concatenate(([0], np.cumsum(np.diff(starts) + np.where(plain, 0, 3 * _MARK))))
            order = np.where(suffix[:, None], [1, 0, 2], [0, 1, 2])
            sizes = np.take_along_axis(size, order, 1) + _MARK
            target = np.empty_like(begin)
            np.put_along_axis(target, order, out[:-1, None] + np.cumsum(sizes, 1) - sizes + _MARK, 1)
            target[plain] = out[:-1][plain, None]
            turn = [0, 2, 1]  # the parts as they stand in the text
            written = np.empty(out[-1], np.uint8)
            written[np.arange(len(data)) + _shifts(begin[:, turn].reshape(-1), (target - begin)[:, turn].reshape(-1), len(data))] = data
            for part, mark in enumerate(MARKS.values()):
                written[target[~plain, part, None] - _MARK + np.arange(_MARK)] = np.frombuffer(mark, np.uint8)
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            lengths = [pa.array(chars[begin[:, k] + size[:, k]] - chars[begin[:, k]], mask=plain) for k in (0, 2)]
            form = np.where(plain, "plain", np.where(suffix, "spm", "psm"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(form.tolist(), pa.string()), *lengths, _strings(written, out)], _COLUMNS)

    return run


_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of them
    with the suffix before the prefix.

    Takes doc_id and text; other columns play no part.  Returns doc_id, n (the
    text's units, between which it may be cut), form (``plain``, ``psm`` or
    ``spm``), prefix_chars and middle_chars (null if plain) and output.  A null text is
    empty; empty texts and texts that hold a mark stay plain.  The same seed and
    doc_id always give the same cuts, so repeated rows give repeated results.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(_rearrange(seed, rate, suffix_first), _SCHEMA)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "output"):
        data, starts = _joined(batch.column("output").cast(pa.binary()).to_pylist())
        form = np.array(batch.column("form").to_pylist(), object)
        mark = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62) & np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8)))
        text = np.searchsorted(starts, mark, "right") - 1
        within = mark + _MARK <= starts[text + 1]
        mark, text = mark[within], text[within]
        begin, size = np.repeat(starts[:-1, None], 3, 1), np.zeros((len(form), 3), np.int64)
        size[:, 0] = np.diff(starts)
        for name, order in _ORDERS.items():
            rows = np.flatnonzero(form == name)
            found = mark[np.isin(text, rows)].reshape(-1, 3)
            parts = [order.index(x) for x in "PMS"]
            begin[rows] = (found + _MARK)[:, parts]
            size[rows] = (np.column_stack((found[:, 1:], starts[1:][rows])) - found - _MARK)[:, parts]
        ends = np.cumsum(size.reshape(-1))
        places = ends - size.reshape(-1)
        restored = data[np.arange(ends[-1]) + _shifts(places, begin.reshape(-1) - places, ends[-1])] if len(ends) else data
        yield pa.RecordBatch.from_arrays([*batch.columns, _strings(restored, np.concatenate(([0], ends[2::3])))], [*batch.schema.names, "restored"])


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, from output and form alone."""
    return rearranged.select(*_COLUMNS).mapInArrow(_restore, f"{_SCHEMA}, restored string")
