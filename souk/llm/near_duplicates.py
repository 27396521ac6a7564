"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every distinct text gets a signature of 45 MinHash values of 16 bits.  The
signature is split into 9 chunks of 5 values.  By the pigeonhole principle two
signatures that differ in at most 17 values have a chunk with at most one
difference, so each chunk is indexed five times, once for each value that may
differ.  Documents that meet under a key are compared on their full shingle
sets: first each with the least id under the key, which settles whole groups of
copies with one comparison a document, then groups that share a key by one member
each, and last all members of groups that are still apart, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import bit_table, stored
from souk.llm.texts import Words, groups, mix, words
from souk.operators.components import components

CHUNKS, CHUNK = 9, 5
BLOCK_IDS, BLOCK_SHINGLES = 2048, 1 << 21
"""About the most documents, and shingles of them, that are compared at once."""
LEAST_EQUAL = 20
"""Equal values, of 45, that signatures of similar texts have: at a similarity of
0.8 fewer than one pair in a million has less."""
SLOTS = 1 << 18
FILTER_WORDS = 1 << 18
"""64-bit words of the filter of wanted documents: 2 MB, however many there are."""
_ODD = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(found: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles by text; a text with fewer words is one shingle."""
    shingles, starts = found.shingles(width)
    out = []
    for i in range(len(starts) - 1):
        if starts[i + 1] > starts[i]:
            out.append(np.unique(shingles[starts[i] : starts[i + 1]]))
        else:
            few = found.hashes[found.starts[i] : found.starts[i + 1]]
            out.append(mix(np.array([sum(int(x) * (2 * k + 3) for k, x in enumerate(few)) % (1 << 64)], np.uint64)) if len(few) else few)
    return out


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            sets = _sets(words(batch.column("text").to_pylist()), width)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), CHUNKS * CHUNK), np.uint16)
            sums = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                sums[0, full] = np.add.reduceat(every, at)
                sums[1, full] = np.add.reduceat(mix(every), at)
                for k, odd in enumerate(_ODD):
                    least = np.minimum.reduceat((every * odd) >> np.uint64(16), at)
                    signature[full, k] = mix(least).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array([row.tobytes() for row in signature], pa.binary())],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "signature"],
            )

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature, its chunks with each value left out in turn."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        keys = np.empty((len(values), CHUNKS, CHUNK), np.uint64)
        for out in range(CHUNK):
            packed = np.zeros(values.shape[:2], np.uint64)
            for k in range(CHUNK):
                if k != out:
                    packed = (packed << np.uint64(16)) | values[:, :, k]
            keys[:, :, out] = mix(packed + np.uint64(1)) + mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out + 7))
        ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), CHUNKS * CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(ids)], ["key", "id"])


def _bits_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the filter keeps an id: a 64-bit word and a bit of it."""
    place = mix(ids.view(np.uint64) + np.uint64(1))
    return (place >> np.uint64(6)) % np.uint64(FILTER_WORDS), np.uint64(1) << (place & np.uint64(63))


def _id_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot, mask = _bits_of(batch.column("id").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int64)), pa.array(mask.view(np.int64))], ["slot", "mask"])


def _full_sets(width: int, table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            known = whole.filter(whole.column("doc_id").is_valid())
            slot, mask = _bits_of(known.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))
            for batch in groups([known.filter(pa.array((table[slot] & mask) != 0))]):
                sets = _sets(words(batch.column("text").to_pylist()), width)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                common = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                keep.append(100 * common >= percent * ((len(a) + len(b)) // 8 - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of
    ``percent``/100 or more, directly or through others.

    Takes ``doc_id`` and ``text``; returns doc_id, n_shingles, component_id
    (the least doc_id of the group) and kept (doc_id = component_id).  Null or
    blank texts are linked with nothing.  Rows that repeat a doc_id are joined
    with each other; a row without doc_id has no group and is kept.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = stored(source.mapInArrow(_signatures(width), "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary"), "signatures")
    content = ["n_shingles", "sum_a", "sum_b"]
    named = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(named.groupBy(content).agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "classes")
    keys = stored(classes.select("id", "signature").mapInArrow(_keys, "key long, id long"), "keys")
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(hubs, "key").groupBy("id").agg(F.min("hub").alias("hub"), F.collect_list("key").alias("keys")), "met")
    # First each id with its least partner, then groups that still share a key, by
    # one member each, and last all members of groups that may yet belong together.
    links = _linked(source, met.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")), width, percent)
    grouped = components(links)
    apart = _groups_under_keys(met.join(grouped, "id", "left").select(F.explode("keys").alias("key"), F.coalesce("component", "id").alias("component"), "id"))
    if not apart.isEmpty():
        near = stored(_neighbours(apart).select("near.a", "near.b"), "near-groups")
        links = links.unionByName(_linked(source, near, width, percent))
        grouped = components(links)
        apart = _groups_under_keys(apart.join(grouped, "id", "left").select("key", F.coalesce(grouped["component"], apart["component"]).alias("component"), "id"))
        missed = _links_between_groups(source, classes.join(met.select("id"), "id", "left_semi").select("id", "n_shingles", "signature"), apart, grouped, width, percent)
        if not missed.isEmpty():
            grouped = components(links.unionByName(missed))
    of_class = classes.join(grouped, "id", "left").select(*content, F.coalesce("component", "id").alias("component"))
    joined = signed.join(of_class, content, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _groups_under_keys(rows: DataFrame) -> DataFrame:
    """(key, component, id): one member of each group under the keys that several share."""
    members = rows.groupBy("key", "component").agg(F.min("id").alias("id"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return stored(members.join(shared, "key", "left_semi"), "groups-under-keys")


def _neighbours(apart: DataFrame) -> DataFrame:
    """Pairs (a, b) of groups that share a key with its least group, once each, and
    a pair of their members, ``near``."""
    least = apart.groupBy("key").agg(F.min(F.struct("component", "id")).alias("least"))
    pairs = apart.join(least, "key").where("component <> least.component")
    return pairs.groupBy(F.col("least.component").alias("a"), F.col("component").alias("b")).agg(F.min(F.struct(F.col("least.id").alias("a"), F.col("id").alias("b"))).alias("near"))


def _links_of_blocks(percent: int):
    """Links between the groups of two blocks, one for each id and group.

    Only pairs whose signatures agree in ``LEAST_EQUAL`` values are compared on
    their full sets, first by a table of bits, which never counts too few."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, component, block, size = (rows.column(c).to_numpy() for c in ("id", "component", "block", "n_shingles"))
        signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS * CHUNK)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        slots = [(x & np.uint64(SLOTS - 1)).astype(np.int32) for x in sets]
        left, right = (np.flatnonzero(block == rows.column(c)[0].as_py()) for c in ("x", "y"))
        values = np.ascontiguousarray(signature[right].T)
        held, found = np.zeros(SLOTS, bool), []
        for i in left:
            equal = np.zeros(len(right), np.uint8)
            for k in range(CHUNKS * CHUNK):
                equal += values[k] == signature[i, k]
            near = right[(equal >= LEAST_EQUAL) & (component[right] != component[i])]
            near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
            if not len(near):
                continue
            held[slots[i]] = True
            most = np.add.reduceat(held[np.concatenate([slots[j] for j in near])], np.concatenate(([0], np.cumsum(size[near])[:-1])), dtype=np.int64)
            held[slots[i]] = False
            linked = set()
            for j in near[100 * most >= percent * (size[near] + size[i] - most)]:
                if component[j] not in linked:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        linked.add(component[j])
                        found.append((ids[i], ids[j]))
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _links_between_groups(source: DataFrame, ids: DataFrame, apart: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between groups that share a key but hold no link so far.

    Takes ``ids`` with their n_shingles and signature.  Groups under a key are one
    family, with all that are connected to them.  The ids of a family are cut into
    blocks of bounded size, those of a large group into blocks of their own.  Every
    two blocks with different groups meet in a place of their own, so that a large
    family is spread over all tasks.
    """
    family = components(_neighbours(apart)).select(F.col("id").alias("component"), F.col("component").alias("family"))
    of_groups = ids.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(of_groups.join(family, "component", "left_semi"), "family-members")
    sizes = stored(placed.groupBy("component").agg(F.sum(F.col("n_shingles") / BLOCK_SHINGLES + 1 / BLOCK_IDS).alias("size")), "group-sizes")
    large = F.col("size") > 1
    known = family.join(sizes, "component").withColumn("own", F.when(large, F.col("component")))
    small = known.where(~large).groupBy(F.col("family").alias("of")).agg(F.sum("size").alias("others"))
    parts = F.ceil(F.when(large, F.col("size")).otherwise(F.col("others"))).cast("int")
    parts_of = known.join(small, F.col("family") == F.col("of"), "left").select("component", "family", F.coalesce("own", F.lit(-1)).alias("own"), F.isnotnull("own").alias("alone"), parts.alias("parts"))
    held = stored(placed.join(parts_of, "component").withColumn("part", F.pmod(F.hash("id"), F.col("parts"))), "families")
    place = ["family", "alone", "own", "part"]
    blocks = stored(held.select(place).distinct().withColumn("block", F.monotonically_increasing_id()), "blocks")
    x, y = (blocks.select("family", F.struct("alone", "own").alias(f"of_{name}"), F.col("block").alias(name)) for name in ("x", "y"))
    pairs = x.join(y, "family").where("x <= y and not (of_x.alone and of_x = of_y)")
    meeting = pairs.select(F.explode(F.array_distinct(F.array("x", "y"))).alias("block"), "x", "y")
    whole = held.join(blocks, place).join(_sets_of(source, held.select("id"), width), "id")
    both = whole.join(meeting, "block").select("x", "y", "block", "id", "component", "n_shingles", "signature", "shingles")
    return stored(both.groupBy("x", "y").applyInArrow(_links_of_blocks(percent), "a long, b long"), "links")


def _sets_of(source: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles): the full shingle sets of some documents.

    A bit filter of bounded size keeps most other texts from being moved.
    """
    table = bit_table(ids.mapInArrow(_id_bits, "slot long, mask long"), FILTER_WORDS)
    sets = source.mapInArrow(_full_sets(width, table), "id long, shingles binary")
    return stored(sets.join(ids, "id", "left_semi").dropDuplicates(["id"]), "shingle-sets")


def _linked(source: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "linked-ids")
    sets = _sets_of(source, wanted, width)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(_confirm(percent), "a long, b long"), "links")
