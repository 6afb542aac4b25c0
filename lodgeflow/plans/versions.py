"""Versioned loads of the property table, Parquet staging with schema evolution,
and the daily incremental load.

Versions without a table format: every load stamps its rows with a
caller-supplied, increasing ``load_id`` and the table is partitioned by
``load_id`` and ``country_code``.  A small ``loads`` table records each load's
id and operation once its rows are there, and only recorded loads are read.  A
load that broke off is written again under its id.  An overwrite does not delete earlier loads; it starts a new
visible range.  Reading "as of" load ``v`` is then a partition-pruned filter:
``load_id`` between the latest overwrite at or before ``v`` and ``v``.
Earlier results never change, because later loads only add partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import themes_text
from lodgeflow.plans import sql_parts
from lodgeflow.plans.property_amenities import (PROPERTY_COLUMNS, PROPERTY_TABLE_DDL,
                                                categorised_rows_sql, property_amenity_rows)
from lodgeflow.session import fresh_dir
from lodgeflow.sources import files
from lodgeflow.sources.feeds import DataFolder
from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.tables.catalog import append_table, read_table, recreate_table, write_partition

LOADS_DDL = "load_id int, operation string"
APPEND, OVERWRITE = "append", "overwrite"
# The quarterly load plan: loads 1, 2 and 4 append, load 3 overwrites.
QUARTERLY_PLAN = [(1, APPEND), (2, APPEND), (3, OVERWRITE), (4, APPEND)]


def create_versioned_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the load-partitioned data table and its loads table."""
    recreate_table(spark, table, f"{PROPERTY_TABLE_DDL}, load_id int", f"{location}/data",
                   ["load_id", "country_code"])
    recreate_table(spark, f"{table}_loads", LOADS_DDL, f"{location}/loads")


def write_load(spark: SparkSession, table: str, rows: DataFrame, load_id: int,
               operation: str) -> None:
    """Record one load: its rows under ``load_id`` and its operation.

    The rows are visible once the load is recorded; a load that was interrupted
    before can be written again.
    """
    if operation not in (APPEND, OVERWRITE):
        raise ValueError(f"unknown load operation {operation!r}")
    known = read_table(spark, f"{table}_loads").where(F.col("load_id") >= load_id).limit(1)
    if known.count():
        raise ValueError(f"load ids must increase; {load_id} is not after the last load")
    write_partition(spark, rows, table, "load_id", load_id)
    append_table(spark, spark.createDataFrame([(load_id, operation)], LOADS_DDL).coalesce(1), f"{table}_loads")


def recorded_rows(spark: SparkSession, table: str, ledger: str) -> DataFrame:
    """The table's rows of all loads that the ledger records."""
    recorded = broadcast_if_small(read_table(spark, ledger).select("load_id").distinct())
    return read_table(spark, table).join(recorded, "load_id", "left_semi")


def visible_range(spark: SparkSession, table: str, version: int) -> tuple[int, int]:
    """First and last load id visible after load ``version``; unknown ids are an error."""
    loads = read_table(spark, f"{table}_loads")
    row = (loads.where(F.col("load_id") <= version)
           .agg(F.max(F.when(F.col("load_id") == version, F.col("load_id"))).alias("hit"),
                F.max(F.when(F.col("operation") == OVERWRITE, F.col("load_id"))).alias("ow"),
                F.min("load_id").alias("first"))
           .collect()[0])
    if row["hit"] is None:
        raise ValueError(f"table {table} has no load {version}")
    return (row["ow"] if row["ow"] is not None else row["first"]), version


def read_as_of(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The rows visible after load ``version``."""
    lo, hi = visible_range(spark, table, version)
    return recorded_rows(spark, table, f"{table}_loads").where(F.col("load_id").between(lo, hi))


def table_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per load: operation, rows written and rows visible right after it."""
    loads = read_table(spark, f"{table}_loads")
    written = (recorded_rows(spark, table, f"{table}_loads")
               .groupBy("load_id").agg(F.count(F.lit(1)).alias("n")))
    return _history(loads, written)


def _history(loads: DataFrame, written: DataFrame) -> DataFrame:
    h = loads.join(written, "load_id", "left").select(
        "load_id", "operation", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written"))
    # Loads are few (one row per load), so ordered windows over them are cheap.
    so_far = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_overwrite = F.max(F.when(F.col("operation") == OVERWRITE, F.col("load_id"))).over(so_far)
    h = h.withColumn("_start", F.coalesce(last_overwrite, F.min("load_id").over(so_far)))
    segment = (Window.partitionBy("_start").orderBy("load_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return h.select("load_id", "operation", "rows_written",
                    F.sum("rows_written").over(segment).cast("bigint").alias("rows_visible"))


def _quarter(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_q", F.quarter("received_at"))


def load_quarterly(spark: SparkSession, data_dir: str, table: str) -> None:
    """Load the feed's rows by quarter of receipt as loads 1 to 4 of the plan."""
    d = DataFolder(spark, data_dir)
    rows = property_amenity_rows(_quarter(d.amenities()), d.mapping(),
                                 d.legacy_country_codes(), keep=["_q"])
    create_versioned_table(spark, table, fresh_dir(spark, table))
    for load_id, op in QUARTERLY_PLAN:
        write_load(spark, table, rows.where(F.col("_q") == load_id).drop("_q"), load_id, op)


# Load whose state the as-of report shows by default.
DEFAULT_AS_OF = 3


def property_table_as_of(spark: SparkSession, data_dir: str, version: int = DEFAULT_AS_OF,
                         table: str = "property_amenities_versions") -> DataFrame:
    """Load the feed quarterly, then read the table as it stood after load ``version``."""
    load_quarterly(spark, data_dir, table)
    return read_as_of(spark, table, version).select("load_id", *PROPERTY_COLUMNS)


def property_table_history(spark: SparkSession, data_dir: str,
                           table: str = "property_amenities_loads") -> DataFrame:
    """Load the feed quarterly, then list every load with its row counts."""
    load_quarterly(spark, data_dir, table)
    return table_history(spark, table)


def amenity_feed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as Parquet in two batches, the later with an extra column, and
    read it back with merged schemas."""
    feed = DataFolder(spark, data_dir).amenities()
    path = fresh_dir(spark, "amenity_feed_staging")
    cut = F.col("received_at") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    files.sink_parquet(feed.where(cut), path)
    later = feed.where(~cut).withColumn("themes_text", themes_text(F.col("popularAmenities")))
    files.sink_parquet_append(later, path)
    back = files.scan_parquet(spark, path, merge_schema=True)
    return back.select(F.col("propertyId.expedia").alias("property_id"), "country",
                       "received_at", "source_file", "themes_text")


INCREMENTAL_COLUMNS = ["property_id", "source_file", "themes", "amenities", "amenities_count",
                       "categories", "country_code"]
INCREMENTAL_DDL = ("property_id string, source_file string, themes string, "
                   "amenities array<string>, amenities_count int, categories array<string>, "
                   "country_code string")


def create_incremental_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the table of categorised rows and the ledger of the files it holds."""
    recreate_table(spark, table, f"{INCREMENTAL_DDL}, load_id int", f"{location}/data",
                   ["load_id", "country_code"])
    recreate_table(spark, f"{table}_files", "source_file string, load_id int", f"{location}/files")


def load_new_files(spark: SparkSession, table: str, feed: DataFrame, mapping: DataFrame,
                   country_codes: DataFrame) -> None:
    """Append the categorised rows of every source file the table does not hold yet.

    The rows are one load.  Its files enter the ledger in one step after all rows
    are written, and rows of a load without files in the ledger are not read.  So
    an interrupted run shows no row, and the next one takes its place.
    """
    ledger = read_table(spark, f"{table}_files")
    load_id = (ledger.agg(F.max("load_id")).first()[0] or 0) + 1
    done = broadcast_if_small(ledger.select(F.col("source_file").alias("_done")))
    todo = feed.join(done, F.col("source_file").eqNullSafe(F.col("_done")), "left_anti")
    rows = property_amenity_rows(todo, mapping, country_codes, keep=["source_file"])
    write_partition(spark, rows, table, "load_id", load_id)
    files_loaded = read_table(spark, table).where(F.col("load_id") == load_id).select("source_file", "load_id").distinct()
    append_table(spark, files_loaded.coalesce(1), f"{table}_files")


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all files that were loaded completely."""
    return recorded_rows(spark, table, f"{table}_files").select(*INCREMENTAL_COLUMNS)


def property_amenities_incremental(spark: SparkSession, data_dir: str,
                                   table: str = "property_amenities_daily") -> DataFrame:
    """Load the files of the first half-year, then all files, then run again: the
    second run adds only the later files and the third adds nothing."""
    d = DataFolder(spark, data_dir)
    create_incremental_table(spark, table, fresh_dir(spark, table))
    feed = d.amenities()
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    early_files = (feed.groupBy("source_file").agg(F.max("received_at").alias("_last"))
                   .where(F.col("_last") < cut).select("source_file"))
    first_half = feed.join(early_files, "source_file", "left_semi")
    for part in (first_half, feed, feed):
        load_new_files(spark, table, part, d.mapping(), d.legacy_country_codes())
    return loaded_rows(spark, table)


PROPERTY_TABLE_HISTORY_SQL = """
WITH plan(load_id, operation) AS (VALUES (1, 'append'), (2, 'append'), (3, 'overwrite'),
                                         (4, 'append')),
w AS (SELECT quarter(received_at) AS load_id, count(*) AS n FROM lodging_amenities GROUP BY 1),
h AS (SELECT p.load_id, p.operation, coalesce(w.n, 0) AS rows_written
      FROM plan p LEFT JOIN w USING (load_id))
SELECT CAST(h.load_id AS INTEGER) AS load_id, h.operation, CAST(h.rows_written AS BIGINT),
       CAST((SELECT sum(x.rows_written) FROM h x
             WHERE x.load_id <= h.load_id
               AND x.load_id >= CASE WHEN h.load_id >= 3 THEN 3 ELSE 1 END) AS BIGINT)
         AS rows_visible
FROM h
"""

# Rows visible after the default as-of load: load 3 overwrote, so only load 3.
PROPERTY_TABLE_AS_OF_SQL = (
    "SELECT load_id, property_id, themes, amenities, amenities_count, categories, "
    "country_code FROM (" + categorised_rows_sql(
        ("CAST(quarter(received_at) AS INTEGER) AS load_id",),
        f"quarter(received_at) = {DEFAULT_AS_OF}") + ")")

PROPERTY_AMENITIES_INCREMENTAL_SQL = (
    "SELECT property_id, source_file, themes, amenities, amenities_count, categories, "
    "country_code FROM (" + categorised_rows_sql(("source_file AS source_file",)) + ")")

AMENITY_FEED_STAGING_SQL = f"""
SELECT propertyId.expedia AS property_id, country, received_at, source_file,
       CASE WHEN received_at >= TIMESTAMP '2024-07-01 00:00:00'
            THEN {sql_parts.initcap("coalesce(array_to_string(popularAmenities, ', '), '')")}
       END AS themes_text
FROM lodging_amenities
"""
