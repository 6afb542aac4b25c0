"""Neighbours in a per-key order without putting a hot key into one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key holding a large share of the data then becomes a straggler.
Here the order is cut into time buckets: neighbours are found inside each
``(key, bucket)`` window, and the first row of a bucket takes its neighbour
from the last row of the key's previous non-empty bucket, found over the small
per-bucket summary.  The result is exact, and the largest window is one key's
rows within one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: Column) -> Column:
    """Calendar days since 1970-01-01 of a timestamp_ntz; zone-free and monotone with time."""
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date"))


def with_previous(df: DataFrame, keys: list[str], order: list[Column], carry: list[str],
                  bucket: Column, prefix: str = "prev_", reverse: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row of the
    same key in ``order`` (the next row when ``reverse``).  ``bucket`` must be
    non-decreasing along ``order``."""
    sort = [o.desc() if reverse else o.asc() for o in order]
    # Rows are dealt once; the windows and the edges below both start from there.
    dealt = df.withColumn("_lf_b", bucket).repartition(*keys, "_lf_b")
    inside = Window.partitionBy(*keys, "_lf_b").orderBy(*sort)
    b = dealt.withColumn("_lf_rn", F.row_number().over(inside))
    for c in carry:
        b = b.withColumn(f"_lf_in_{c}", F.lag(c).over(inside))
    # Edge row of every bucket (last in the chosen direction), then the edge of the
    # previous bucket per key: one row per (key, bucket), small next to the data.
    rank = F.struct(*order)
    pick = F.min_by if reverse else F.max_by
    edges = dealt.select(*keys, "_lf_b", rank.alias("_lf_rank"),
                         F.struct(*carry).alias("_lf_vals"))
    edges = edges.groupBy(*keys, "_lf_b").agg(pick("_lf_vals", "_lf_rank").alias("_lf_edge"))
    across = Window.partitionBy(*keys).orderBy(F.col("_lf_b").desc() if reverse else "_lf_b")
    edges = edges.select(*keys, "_lf_b", F.lag("_lf_edge").over(across).alias("_lf_before"))
    cond = [b[k].eqNullSafe(edges[k]) for k in keys] + [b["_lf_b"] == edges["_lf_b"]]
    joined = b.join(edges, cond, "left")
    out = joined.select(b["*"], edges["_lf_before"])
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_lf_rn") == 1, F.col("_lf_before")[c])
                             .otherwise(F.col(f"_lf_in_{c}")))
    return out.drop("_lf_b", "_lf_rn", "_lf_before", *[f"_lf_in_{c}" for c in carry])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], value_cols: list[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the values of the row greatest in ``order``.

    A single aggregation with ``max_by``: map-side partial aggregation keeps
    only one candidate per key per task, so hot keys never pile up in a shuffle.
    """
    aggs = [F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_lf_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_lf_pick.*", *([count_as] if count_as else []))
