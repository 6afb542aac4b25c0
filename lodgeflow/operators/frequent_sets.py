"""Sets of items that many rows hold in full.

Only items that are frequent on their own can be part of a frequent set.  For each
of them, a row is one bit.  The sets are found size by size: two frequent sets that
differ in their last item only make a candidate of the next size.  Spark counts the
rows that hold a candidate by combining the bits of its items, in every partition
at once, so a size costs one pass over a few bytes per row.  Only the frequent sets
themselves, which are the result, come to the driver to form the next candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import written

# Candidates whose bits are combined at a time.
_AT_ONCE = 1000


def frequent_sets(rows: DataFrame, items: str, smallest: int) -> DataFrame:
    """``(items, freq)``: every non-empty set that at least ``smallest`` rows hold in full.

    ``items`` names an array column of distinct strings.  Sets are sorted.
    """
    counts = (rows.select(F.explode(items).alias("item")).where("item IS NOT NULL").groupBy("item")
              .agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= smallest))
    found = written(counts, "frequent-items")
    names = sorted(row["item"] for row in found.select("item").collect())
    result = found.select(F.array("item").alias("items"), "freq")
    held = written(_held_items(rows.select(items), names), "held-items") if len(names) > 1 else None
    sets = np.arange(len(names), dtype=np.int32)[:, None]
    while len(candidates := _one_larger(sets)):
        larger = written(_holding(held, candidates, len(names)).where(F.col("freq") >= smallest), "frequent-sets")
        sets = np.array(sorted(row["places"] for row in larger.select("places").collect()), np.int32)
        result = result.union(larger.select(F.transform("places", lambda at: F.lit(names)[at]), "freq"))
    return result


def _one_larger(sets: np.ndarray) -> np.ndarray:
    """Sets of one more item, from each two of the sorted ``sets`` that only differ in the last one."""
    if len(sets) < 2:
        return sets[:0]
    new_start = np.flatnonzero(np.r_[True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1), True])
    last = np.repeat(new_start[1:], np.diff(new_start))
    partners = last - np.arange(len(sets)) - 1
    first = np.repeat(np.arange(len(sets)), partners)
    nth = np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    return np.column_stack([sets[first], sets[first + 1 + nth, -1]])


def _held_items(rows: DataFrame, names: list[str]) -> DataFrame:
    """``(bits)``: for some rows at a time, one bit per row for each of the names in turn."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(names, pa.string())
        for batch in batches:
            column = batch.column(0)
            places = pc.index_in(pc.list_flatten(column).cast(pa.string()), wanted)
            known = pc.is_valid(places).to_numpy(zero_copy_only=False)
            held = np.zeros((len(names), len(column)), bool)
            held[places.drop_null().to_numpy(), pc.list_parent_indices(column).to_numpy()[known]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])

    return rows.mapInArrow(pack, "bits binary")


def _holding(held: DataFrame, candidates: np.ndarray, n_names: int) -> DataFrame:
    """``(places, freq)``: how many rows hold each candidate."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for bits in batch.column(0):
                items = np.frombuffer(bits.as_buffer(), np.uint8).reshape(n_names, -1)
                for at in range(0, len(candidates), _AT_ONCE):
                    part = candidates[at:at + _AT_ONCE]
                    every = items[part[:, 0]]
                    for k in range(1, part.shape[1]):
                        every &= items[part[:, k]]
                    total[at:at + _AT_ONCE] += np.bitwise_count(every).sum(axis=1, dtype=np.int64)
        seen = np.flatnonzero(total)
        ends = np.arange(len(seen) + 1, dtype=np.int32) * candidates.shape[1]
        places = pa.ListArray.from_arrays(pa.array(ends), pa.array(candidates[seen].ravel()))
        yield pa.RecordBatch.from_arrays([places, pa.array(total[seen])], ["places", "n"])

    return (held.mapInArrow(count, "places array<int>, n long")
            .groupBy("places").agg(F.sum("n").alias("freq")))
