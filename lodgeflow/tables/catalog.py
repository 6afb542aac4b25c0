"""Catalog tables: recreate with a fixed schema, append, replace and read back.

Tables are external Parquet tables at a caller-chosen location.  The format is
a parameter, so a cluster with a table format such as Iceberg can pass it.
Columns are matched by name, never by position, and partitioning is restated
on every write so a replacement keeps it.  Errors propagate: a failed write
fails the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import fresh_dir

# Rows of one task and partition value that are kept together when they are rebalanced.
ROWS_TOGETHER = 50_000

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Remove a table's catalog entry.  Only external tables are dropped, which
    leaves their files in place; a managed table (whose drop would delete data)
    is refused."""
    _check_name(name)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"refusing to drop {kind.lower()} table {name}; pass another name")
    spark.sql(f"DROP TABLE {name}")


def recreate_table(spark: SparkSession, name: str, columns_ddl: str, location: str,
                   partition_by: list[str] | None = None, fmt: str = "parquet",
                   properties: dict[str, str] | None = None) -> None:
    """Drop the table if present, then create it empty with a fixed schema at
    ``location`` (an external table, so dropping it later never deletes files)."""
    _check_name(name)
    drop_external_table(spark, name)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(
            f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    location = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING {fmt}{parts} "
              f"LOCATION '{location}'{props}")


def save_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> None:
    """Write ``df`` to ``location`` and make it the table ``name``, in place of any before.

    The rows are complete before the name points to them.
    """
    _check_name(name)
    df.write.mode("errorifexists").parquet(location)
    drop_external_table(spark, name)
    location = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(_check_name(name)).columns


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows gathered by the partition columns, so each task writes few folders.

    A task may hold nothing but one large partition value.  Its rows are numbered
    and parted by ``ROWS_TOGETHER``, as no single task should take all of them.
    """
    nth = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    parted = df.withColumn("_rows_together", F.floor(nth / ROWS_TOGETHER))
    return parted.hint("rebalance", *columns, "_rows_together").drop("_rows_together")


def append_table(spark: SparkSession, df: DataFrame, name: str,
                 partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Append by column name.

    Rows are rebalanced by the partition columns first so each task writes few
    partition folders and a dominant partition value is split over tasks.
    """
    cols = table_columns(spark, name)
    out = df.select(*cols)
    if partition_by:
        out = _rebalanced(out, partition_by)
    writer = out.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Replace all rows of a table; ``df`` may read the table itself.

    The new rows are written to a folder of their own, as a second table with the
    columns and types of ``df``.  Only when they are complete do the two tables
    change names.  Until then, and after any failure, the old rows stay readable.
    No partition of the old table is left, and its files stay where they are.
    """
    _check_name(name)
    following, before = f"{name}_replacement", f"{name}_replaced"
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(before):
        _rename(spark, before, name)  # an earlier run ended between the two renames
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"refusing to replace managed table {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    recreate_table(spark, following, columns, fresh_dir(spark, following), partition_by, fmt)
    append_table(spark, df, following, partition_by, fmt)
    drop_external_table(spark, before)
    _rename(spark, name, before)
    try:
        _rename(spark, following, name)
    except Exception:
        _rename(spark, before, name)
        raise
    drop_external_table(spark, before)


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")


def write_partition(spark: SparkSession, df: DataFrame, name: str, column: str, value: int) -> None:
    """Write ``df`` as the table's rows of one partition value, in place of any before.

    ``column`` is the table's first partition column.  A run that is repeated after
    it broke off replaces what the broken one left.
    """
    _check_name(name)
    view = f"{name.replace('.', '_')}_rows"
    others = [c for c in table_columns(spark, name) if c != column]
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition and c.name != column]
    _rebalanced(df.select(*others), partitions).createOrReplaceTempView(view)
    target = ", ".join([f"{column} = {int(value)}", *partitions])
    before = spark.conf.get(_OVERWRITE_MODE)
    # Static mode also empties the partitions below this one that get no rows.
    spark.conf.set(_OVERWRITE_MODE, "static")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({target}) SELECT * FROM {view}")
    finally:
        spark.conf.set(_OVERWRITE_MODE, before)
        spark.catalog.dropTempView(view)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(_check_name(name))
