"""Intermediate tables in the shared work folder, and bounded tables for tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import stored

__all__ = ["bit_table", "most_frequent", "stored", "told_apart", "without"]

MARKS = 1 << 24
"""Bits that tell documents apart, in 64-bit masks: a few MB, however many documents."""


def bit_table(bits: DataFrame, size: int) -> np.ndarray:
    """Merge rows (slot long, mask long) into one array of ``size`` masks.

    At most ``size`` rows reach the Spark driver, however many rows come in.
    """
    merged = bits.groupBy("slot").agg(F.bit_or(F.col("mask").cast("long")).alias("mask")).toArrow()
    table = np.zeros(size, np.uint64)
    table[merged["slot"].to_numpy()] = merged["mask"].to_numpy().view(np.uint64)
    return table


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``times``: at most ``most``, and fewer rather than
    some of about equal frequency.

    Only the sizes of up to 1,024 frequency classes reach the Spark driver.
    """
    level = F.floor(16 * F.log2("times"))
    left, least = most, None
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        if row["count"] > left:
            break
        left, least = left - row["count"], row["level"]
    return counted.where(level >= least if least is not None else F.lit(False))


def told_apart(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose doc_id may be among ``ids``, and all others, in place.

    Every task gets one bit for each id, in a table of bounded size, so that no text
    is moved to find out.  The first part holds all documents with one of the ids,
    and more of the others only where ids are many.  Documents without doc_id may
    be in either part.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    slot, bit = F.shiftright(place, 6), (place % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = F.broadcast(stored(ids.select(slot.alias("slot"), mask.alias("mask")).groupBy("slot").agg(F.bit_or("mask").alias("mask")), "id-marks"))
    marked = (slot == marks["slot"]) & (F.bit_get(marks["mask"], bit) == 1)
    return documents.join(marks, marked, "left_semi"), documents.join(marks, marked, "left_anti")


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among ``ids``; texts of most others stay in place."""
    near, far = told_apart(documents, ids)
    return far.unionByName(near.join(ids, "doc_id", "left_anti").select(documents.columns))
