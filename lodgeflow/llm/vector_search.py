"""Exact search for the vectors with the largest inner product.

Components are turned into integers, so scores are exact.  Candidates are held
in vertical layout, one row per dimension.  A query's scores grow block of
dimensions by block; after each block the rest of a score can be no larger than
the product of what is left of both vectors' lengths.  Candidates that can't
reach the query's k-th best score any more are dropped and the survivors moved
together, so later blocks touch few of them.

Queries and candidates meet in a grid of blocks of bounded size.  Each cell
keeps its k best per query, and the cells' lists are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.session import written

CELL_QUERIES = 2_000
CELL_CANDIDATES = 5_000
DIMENSIONS = 16


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``.

    Vectors that are NULL or hold a NULL or non-finite component are left out,
    as are rows without ``vec_id``.  Where rows repeat a ``vec_id``, the
    smallest vector counts.  Components must stay below 2 ** 31 in size.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", whole.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray,
                  vec_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's k best candidates.

    ``candidates`` has a row per vector and ``vec_ids`` ascends.
    """
    layout = np.ascontiguousarray(candidates.T)
    cuts = list(range(0, len(layout), DIMENSIONS)) + [len(layout)]

    def rest(vectors: np.ndarray) -> np.ndarray:
        """Length of what is left of each vector (columns) from each cut on."""
        squares = np.add.reduceat(vectors.astype(float) ** 2, cuts[:-1], axis=0)
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

    found = []
    if not len(layout):
        return [(int(q), int(v), 0) for q in query_ids for v in vec_ids[vec_ids != q][:k]]
    left, query_left = rest(layout), rest(np.ascontiguousarray(queries.T))
    for i, (query, query_id) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(vec_ids != query_id)
        block, scores = layout[:, alive] if len(alive) < len(vec_ids) else layout, 0
        for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            scores = scores + query[lo:hi] @ (layout[lo:hi, alive] if b else block[lo:hi])
            if hi == len(layout) or len(alive) <= k:
                continue
            room = left[b + 1, alive] * query_left[b + 1, i] * (1 + 1e-9) + 1e-6
            sure = np.partition(scores - room, -k)[-k]
            keep = scores + room >= sure
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((vec_ids[alive], -scores))[:k]
        found += [(int(query_id), int(vec_ids[alive[j]]), int(scores[j])) for j in best]
    return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k largest inner products.

    Both frames are ``(vec_id, vector)``.  A query never matches its own
    ``vec_id``; ties go to the smaller one; vectors of other lengths don't meet.
    """
    query_blocks = max(1, -(-queries.count() // CELL_QUERIES))
    blocks = max(1, -(-vectors.count() // CELL_CANDIDATES))
    dealt = F.xxhash64("vec_id")

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    left = queries.select("vec_id", "vector", F.size("vector").alias("size"),
                          F.pmod(dealt, F.lit(query_blocks)).alias("query_block"),
                          F.explode(numbers(blocks)).alias("block"))
    right = vectors.select("vec_id", "vector", F.size("vector").alias("size"),
                           F.explode(numbers(query_blocks)).alias("query_block"),
                           F.pmod(dealt, F.lit(blocks)).alias("block"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(there):
            there = there.sort_values("vec_id")
            rows = best_of_block(np.stack(asked["vector"]), asked["vec_id"].to_numpy(),
                                 np.stack(there["vector"]), there["vec_id"].to_numpy(), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    cell = ["size", "query_block", "block"]
    cells = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of every ``every``-th of the ``embeddings`` among all others."""
    vectors = written(integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "vectors")
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0), k)
