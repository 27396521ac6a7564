"""Order-independent document fingerprints that can be updated by paragraph.

Each paragraph (line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors, each number modulo a power of two.
Adding or taking away a paragraph adds or subtracts its vector.  The first two
numbers, modulo 2**64, come from the paragraph's exact bytes and settle
equality.  The other 128, modulo 2**32, count its pairs of neighbouring words
with random signs, so the angle between two fingerprints tells how alike two
documents are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.texts import words

LANES = 128


def paragraph_sums(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of some texts: exact sums (n, 2) and signed counts (n, LANES)."""
    paragraphs, owner = [], []
    for i, text in enumerate(texts):
        parts = text.split(b"\n") if text else []
        paragraphs += parts
        owner += [i] * len(parts)
    exact, counts = np.zeros((len(texts), 2), np.uint64), np.zeros((len(texts), LANES), np.uint32)
    if not paragraphs:
        return exact, counts
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, paragraphs)), "<u8").reshape(-1, 2)
    owner = np.array(owner)
    np.add.at(exact, owner, digests)
    found = words(paragraphs)
    pairs, starts = found.shingles(2)
    single = np.flatnonzero(np.diff(found.starts) == 1)  # a paragraph of one word counts that word
    features = np.concatenate((pairs, found.hashes[found.starts[single]]))
    of = np.concatenate((np.repeat(owner, np.diff(starts)), owner[single]))
    lane = of * LANES + (features % np.uint64(LANES)).astype(np.int64)
    sign = 1.0 - 2.0 * (features >> np.uint64(63)).astype(np.float64)
    total = np.bincount(lane, sign, len(texts) * LANES).astype(np.int64)
    return exact, total.astype(np.uint32).reshape(-1, LANES)


def written(exact: np.ndarray, counts: np.ndarray) -> str:
    """A fingerprint as text; equal for equal sums."""
    return base64.b64encode(exact.astype("<u8").tobytes() + counts.astype("<u4").tobytes()).decode()


def _read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[:16], "<u8"), np.frombuffer(raw[16:], "<u4")


def changed(fingerprint: str, added: list[bytes] = (), removed: list[bytes] = ()) -> str:
    """The fingerprint after paragraphs were added and removed."""
    exact, counts = _read(fingerprint)
    for paragraphs, sign in ((added, 1), (removed, -1)):
        more, further = paragraph_sums(list(paragraphs))
        exact = exact + more.sum(0, dtype=np.uint64) * np.uint64(sign % (1 << 64))
        counts = counts + further.sum(0, dtype=np.uint32) * np.uint32(sign % (1 << 32))
    return written(exact, counts)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row from 0 to 1; 1 exactly for equal fingerprints."""
    x, y = (k[1].astype(np.uint32).view(np.int32).astype(np.float64) for k in (a, b))
    sizes = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    angle = np.clip((x * y).sum(1) / np.maximum(sizes, 1e-12), 0, 0.999999)
    return np.where((a[0] == b[0]).all(1) & (a[1] == b[1]).all(1), 1.0, angle)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by bucket and falling order; a row's next document follows it."""
    held: list[tuple] = []

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        own = [(row, later) for row, later in zip(rows, rows[1:]) if row[3] == 0]
        ids, texts = [row[1] for row, _ in own], [row[2] or "" for row, _ in own]
        following = [(later[2] or "") if later[0] == row[0] else text for (row, later), text in zip(own, texts, strict=True)]
        cut = [len(t) // 2 for t in texts]
        edited = [(t[: len(t) - n] + f[:n]).encode() for t, f, n in zip(texts, following, cut, strict=True)]
        plain, other, after = (paragraph_sums(x) for x in ([t.encode() for t in texts], edited, [t.encode() for t in following]))
        columns = [ids, [len(t) for t in texts], [hashlib.sha256(x).hexdigest() for x in edited], list(map(written, *plain)), list(map(written, *other)), likeness(plain, other), likeness(plain, after)]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "doc_id", "text", "copied")), strict=True):
            held.append(row)
            size += len(row[2] or "")
            if size > 1 << 19 and len(held) > 1:
                yield finished(held)
                held, size = held[-1:], len(held[-1][2] or "")
    if held:
        yield finished([*held, (None, None, None, 1)])


def fingerprint_edits(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprints of all texts, and of each with its second half replaced.

    The last floor(n/2) characters of a text give way to the first as many (or
    all) of the next document by falling doc_id; the last is followed by the
    first.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  A null text is empty; rows
    without doc_id come last; rows that repeat a doc_id are in order of their text.

    Documents are dealt out by ranges of doc_id.  The first document of each
    range is copied to the end of the range before it, so one shuffle of the
    texts is enough.
    """
    spark = documents.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = documents.select("doc_id", "text")
    order = F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1))
    cuts = source.select(order.alias("place")).agg(F.percentile_approx("place", [k / buckets for k in range(1, buckets)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts))]) if cuts else F.array().cast("array<long>")
    placed = source.select(order.alias("place"), "doc_id", "text").withColumn("bucket", F.size(F.filter(bounds, lambda x: x < F.col("place"))))
    first = placed.groupBy("bucket").agg(F.min("place").alias("place"))
    row = Window.orderBy("bucket")
    ends = {r["place"]: r["before"] for r in first.select("place", F.lag("bucket").over(row).alias("before")).collect()}
    last = max((r["bucket"] for r in first.select("bucket").collect()), default=0)
    copies = F.create_map(*[F.lit(x).cast("long") if k == 0 else F.lit(x) for place, before in ends.items() for k, x in enumerate((place, last if before is None else before))]) if ends else None
    own = placed.withColumn("copied", F.lit(0))
    if copies is not None:
        again = placed.where(F.col("place").isin(list(ends))).withColumn("bucket", copies[F.col("place")]).withColumn("copied", F.lit(1))
        own = own.unionByName(again)
    dealt = own.repartition(buckets, "bucket").sortWithinPartitions("bucket", "copied", "place", "text")
    return dealt.select("bucket", "doc_id", "text", "copied").mapInArrow(_edit, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
