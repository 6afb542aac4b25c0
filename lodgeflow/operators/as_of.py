"""Joins with what was known, or valid, at a row's own time.

Both joins are exact and need no comparison of a row with every earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.session import written


def with_latest_known(rows: DataFrame, versions: DataFrame, key: str, time: str, rank: list[str],
                      values: list[str]) -> DataFrame:
    """Add ``values`` of the greatest version by ``rank`` that had arrived at each row's ``time``.

    ``rows`` and ``versions`` both have ``key`` and ``time``, neither NULL; a version that arrives
    at the very time of a row counts for it.  Rows without a version get NULLs.

    Both sides are put in one order of arrival per key, and a running maximum over
    the versions gives each row its own.  The order is cut into range partitions:
    the maximum runs inside each, and what the key's earlier partitions knew is
    added from their maxima.  So a key that holds most rows is worked on by many tasks.
    """
    best = F.struct(F.struct(*rank).alias("rank"), F.struct(*values).alias("values"))
    arrived = versions.select(key, time, best.alias("known"), F.lit(None).alias("row"))
    asking = rows.select(key, time, F.lit(None).alias("known"), F.struct("*").alias("row"))
    # Versions come before the rows of the same time.
    order = [time, F.col("row").isNotNull()]
    events = written(arrived.unionByName(asking).repartitionByRange(key, *order, F.xxhash64("known", "row"))
                     .withColumn("part", F.spark_partition_id()), "arrivals")
    running = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy(key, "part").agg(F.max("known").alias("part_known"))
              .select(key, "part", F.max("part_known").over(earlier).alias("before")))
    found = (events.withColumn("inside", F.max("known").over(running)).where(F.col("row").isNotNull())
             .join(before, [key, "part"], "left")
             .select("row", F.greatest("before", "inside").alias("found")))
    return found.select("row.*", *[F.col("found")["values"][name].alias(name) for name in values])


def daily_quotes(quotes: DataFrame, key: str, day: str) -> DataFrame:
    """One row per ``key`` and calendar day: the quote valid on it, with its own day as ``quote_day``.

    A quote is valid until the day before the key's next one, the last up to the
    last day of the table.  The result has as many rows as keys have days.
    """
    next_day = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    last_day = F.max(day).over(Window.partitionBy())
    valid = quotes.withColumn("until", F.coalesce(F.date_sub(next_day, 1), last_day))
    return valid.withColumn("quote_day", F.col(day)).withColumn(day, F.explode(F.sequence(day, "until"))).drop("until")


def with_quote_as_of(rows: DataFrame, quotes: DataFrame, key: str, day: Column, values: list[str]) -> DataFrame:
    """Add ``quote_day`` and ``values`` of the key's latest quote on or before ``day``.

    ``quotes`` has one row per ``key`` and ``quoted_on``.  Days before a key's first
    quote, and keys without any, get NULLs.
    """
    daily = daily_quotes(quotes.select(F.col(key).alias("_key"), "quoted_on", *values), "_key", "quoted_on")
    last_day = quotes.agg(F.max("quoted_on")).first()[0]
    matches = (F.col(key) == F.col("_key")) & (F.least(day, F.lit(last_day)) == F.col("quoted_on"))
    return rows.join(broadcast_if_small(daily), matches, "left").drop("_key", "quoted_on")
