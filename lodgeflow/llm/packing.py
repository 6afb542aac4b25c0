"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; the first piece may
be shorter.  Pieces are packed by minimum bin slack: each sequence starts with
the longest piece left, and a subset-sum over the lengths still available
(a bitset of reachable sums) finds the fullest way to complete it.

The choice depends only on how many pieces of each length are left, so it is
made on the table of lengths, which has at most ``capacity`` rows for any
corpus.  A combination stays the fullest while its pieces last, so it is taken
as often as they do; the plan has a few thousand entries at most.  Pieces then
find their places in parallel: the n-th piece of a length goes where the plan
puts the n-th piece of that length.

Every piece carries its token ids.  They are written once and stay where they
are: each task numbers its own pieces, and only counts are put in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tokens import (broadcast_tokenizer, default_tokenizer, in_groups,
                                  loaded_tokenizer)
from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.session import written

CAPACITY = 1024
END_ID = 2

_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


def token_pieces(docs: DataFrame, tokenizer: Broadcast, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids, part, nth)``: the pieces of every document.

    A document is the ids of its text and ``end_id``; NULL text counts as empty.
    ``ids`` holds a piece's token ids as little-endian 32-bit integers.  ``nth``
    numbers the pieces of one length that one task (``part``) made, from 0.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_tokenizer(tokenizer.value)
        part, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for texts in in_groups(batch.column(1).to_pylist()):
                rows = []
                for ids in encoder.encode(texts):
                    ids += end
                    n = len(ids) // 4
                    first = (n - 1) % capacity + 1
                    bounds = [0, *range(first, n + 1, capacity)]
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                        rows.append((doc_ids[at], i, a, b - a, ids[4 * a:4 * b], part, made[b - a]))
                        made[b - a] += 1
                    at += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
                       ).mapInArrow(cut, _PIECES)


def fullest_combination(left: np.ndarray, capacity: int) -> dict[int, int]:
    """``{length: pieces}`` with the largest sum up to ``capacity``, longer pieces first.

    ``left[n]`` is the number of pieces of length n that are left.
    """
    sums, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in np.flatnonzero(left[:capacity + 1])[::-1].tolist():
        steps.append((length, sums))
        most, part = min(int(left[length]), capacity // length), 1
        while most > 0:  # 1, 2, 4, ... pieces at a time reach every number of them
            take = min(part, most)
            sums |= (sums << (take * length)) & within
            most, part = most - take, part * 2
        if sums >> capacity:
            break
    target, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> target & 1:
            target -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per length and combination: pieces from number ``rank`` on fill the
    sequences from ``sequence_id`` on, ``each`` of them side by side from ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, rows, sequence = np.zeros_like(left), [], 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        chosen = fullest_combination(left, capacity - longest) if longest < capacity else {}
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(int(left[n]) // each for n, each in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], sequence, each, offset))
            used[length] += times * each
            left[length] -= times * each
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence_id", "each", "offset"]
                        ).astype("int64").sort_values(["length", "rank"], ignore_index=True)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, the number of a piece among those of its length, from 0.

    Only the number of pieces by length and part is summed in order.
    """
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(broadcast_if_small(before), ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("nth")))


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; every piece gets one place.

    ``pieces`` must be stable when it is read again, such as a written table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    # One sorted key finds the plan's row for a length and a number within it.
    width = max([1, *counts.values()])
    keys = (plan["length"] * width + plan["rank"]).to_numpy()
    first, sequences, each, offsets = (plan[c].to_numpy() for c in ("rank", "sequence_id", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() * width + rank.to_numpy(), "right") - 1
        step = rank.to_numpy() - first[row]
        return pd.DataFrame({"sequence_id": sequences[row] + step // each[row],
                             "offset": offsets[row] + step % each[row] * length.to_numpy()})

    return (_numbered(pieces).withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def packed_documents(docs: DataFrame, tokenizer: Broadcast, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)``; a sequence
    is the ``ids`` of its pieces in the order of ``offset``.
    Rows without text are one end token; a NULL ``doc_id`` and repeated rows are
    packed like any other; an empty table gives no rows; other columns are ignored.
    """
    return packed(written(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def document_packing(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all ``documents`` into as few sequences of 1024 tokens as possible.

    Token ids are given as their checksum, ``ids_crc32``.
    """
    tokenizer = broadcast_tokenizer(spark, tokenizer_path or default_tokenizer())
    places = packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return places.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
