"""Running totals within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, group: str, part: str, order: list[str], value: Column,
                       name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by ``part``, then ``order``.  Each part is summed by itself;
    only the parts' sums are put in order for a whole group.  So a group that
    holds most rows is worked on by as many tasks as it has parts.  ``group`` and
    ``part`` must not be NULL.
    """
    earlier = Window.unboundedPreceding, -1
    before = (df.groupBy(group, part).agg(F.sum(value).alias("part_sum"))
              .select(group, part, F.coalesce(F.sum("part_sum").over(
                  Window.partitionBy(group).orderBy(part).rowsBetween(*earlier)), F.lit(0)).alias("before_part")))
    within = F.coalesce(F.sum(value).over(
        Window.partitionBy(group, part).orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    return (df.withColumn("within_part", within).join(before, [group, part])
            .withColumn(name, F.col("before_part") + F.col("within_part")).drop("before_part", "within_part"))
