"""Property amenities: one categorised, labelled row per amenity-feed record.

For each record the amenity groups of both structs are joined into one
lower-cased text, split into tokens, normalised to snake keys, labelled and
categorised with the last-wins rule; the country name becomes a legacy code.
The load writes the rows to a table partitioned by country code.

The transform is a single projection plus one broadcast join of the country
lookup: no shuffle touches the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import nested, text
from lodgeflow.operators.categories import categorize_keys, mapping_last
from lodgeflow.operators.countries import join_country_code
from lodgeflow.plans import sql_parts
from lodgeflow.session import fresh_dir
from lodgeflow.sources.feeds import DataFolder
from lodgeflow.tables.catalog import append_table, replace_table, read_table, recreate_table

PROPERTY_TABLE_DDL = ("property_id string, themes string, amenities array<string>, "
                      "amenities_count int, categories array<string>, country_code string")
PROPERTY_COLUMNS = ["property_id", "themes", "amenities", "amenities_count", "categories",
                    "country_code"]


_KEYS = f"list_transform({sql_parts.TOKENS}, lambda t: {sql_parts.snake('t')})"

def categorised_rows_sql(extra: tuple[str, ...] = (), where: str = "TRUE") -> str:
    """Reference SQL (DuckDB) for the categorised property rows; ``extra`` are
    feed expressions (with aliases) carried through, ``where`` filters the feed."""
    carried = "".join(f", {e}" for e in extra)
    out = "".join(f", k.{e.split(' AS ')[-1].strip()}" for e in extra)
    return f"""
WITH {sql_parts.MAPPING_VALUES_CTE},
{sql_parts.MAPPING_LAST_MAP_CTE},
keyed AS (
  SELECT propertyId.expedia AS property_id,
         {sql_parts.initcap("coalesce(array_to_string(popularAmenities, ', '), '')")} AS themes,
         {_KEYS} AS keys,
         CAST(len(string_split({sql_parts.COMBINED_TEXT}, ', ')) AS INTEGER) AS amenities_count,
         country{carried}
  FROM lodging_amenities WHERE {where})
SELECT k.property_id, k.themes,
       list_transform(k.keys, lambda x: {sql_parts.initcap("replace(x, '_', ' ')")}) AS amenities,
       k.amenities_count,
       {sql_parts.last_wins("k.keys")} AS categories,
       c.country_code{out}
FROM keyed k CROSS JOIN mapping_last ml
LEFT JOIN country_codes_legacy c ON c.country = k.country
"""


CATEGORISED_PROPERTY_ROWS_SQL = categorised_rows_sql()


def property_amenity_rows(feed: DataFrame, mapping: DataFrame, country_codes: DataFrame,
                          keep: list[str] | None = None) -> DataFrame:
    """The categorised rows; ``keep`` names extra feed columns to carry along."""
    rows = feed.select(
        F.col("propertyId.expedia").alias("property_id"),
        text.themes_text(F.col("popularAmenities")).alias("themes"),
        nested.combined_text(feed).alias("_text"),
        "country",
        *(keep or []),
    )
    s = F.col("_text")
    rows = rows.select("*", text.snake_keys(nested.tokens(s)).alias("_keys"),
                       nested.count_comma_space(s).alias("amenities_count")).drop("_text")
    rows = categorize_keys(rows, "_keys", "categories", mapping_last(mapping))
    rows = rows.withColumn("amenities", text.display_labels(F.col("_keys")))
    rows = join_country_code(rows, country_codes)
    return rows.select(*PROPERTY_COLUMNS, *(keep or []))


def load_property_amenities(spark: SparkSession, rows: DataFrame, table: str,
                            location: str, fmt: str = "parquet") -> DataFrame:
    """Recreate the country-partitioned table, append the rows and read it back."""
    recreate_table(spark, table, PROPERTY_TABLE_DDL, location, ["country_code"], fmt,
                   {"purpose": "categorised property amenities"})
    append_table(spark, rows, table, ["country_code"], fmt)
    return read_table(spark, table)


def property_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorised rows of the feed in ``data_dir``, without writing them."""
    d = DataFolder(spark, data_dir)
    return property_amenity_rows(d.amenities(), d.mapping(), d.legacy_country_codes())


def property_amenities_load(spark: SparkSession, data_dir: str,
                            table: str = "property_amenities") -> DataFrame:
    """Flagship load of the feed in ``data_dir``; returns the table as read back."""
    rows = property_amenities(spark, data_dir)
    out = load_property_amenities(spark, rows, table, fresh_dir(spark, table))
    return out.select(*PROPERTY_COLUMNS)


def property_amenities_refresh(spark: SparkSession, data_dir: str,
                               table: str = "property_amenities_current") -> DataFrame:
    """Load the records received before July 2024, then replace all rows by the whole feed's."""
    d = DataFolder(spark, data_dir)
    early = d.amenities().where(F.col("received_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    load_property_amenities(spark, property_amenity_rows(early, d.mapping(), d.legacy_country_codes()),
                            table, fresh_dir(spark, table))
    replace_table(spark, property_amenities(spark, data_dir), table, ["country_code"])
    return read_table(spark, table).select(*PROPERTY_COLUMNS)


RECODED_COLUMNS = ["property_id", "themes", "amenities", "amenities_count", "categories", "country",
                   "legacy_code", "country_code"]


def recode_countries(spark: SparkSession, table: str, country_codes: DataFrame) -> None:
    """Replace a loaded table by the same rows under the codes of ``country_codes``.

    The table keeps ``country``, the feed's country name.  Its codes from before
    stay in ``legacy_code``; names that the lookup lacks get a NULL code.
    """
    rows = read_table(spark, table).withColumnRenamed("country_code", "legacy_code")
    replace_table(spark, join_country_code(rows, country_codes).select(*RECODED_COLUMNS), table, ["country_code"])


def property_country_recode(spark: SparkSession, data_dir: str, table: str = "property_amenities_recoded") -> DataFrame:
    """Load the feed under legacy country codes, then move the whole table to standard codes."""
    d = DataFolder(spark, data_dir)
    rows = property_amenity_rows(d.amenities(), d.mapping(), d.legacy_country_codes(), keep=["country"])
    recreate_table(spark, table, f"{PROPERTY_TABLE_DDL}, country string", fresh_dir(spark, table), ["country_code"])
    append_table(spark, rows, table, ["country_code"])
    recode_countries(spark, table, d.country_codes())
    return read_table(spark, table).select(*RECODED_COLUMNS)


PROPERTY_COUNTRY_RECODE_SQL = f"""
SELECT r.property_id, r.themes, r.amenities, r.amenities_count, r.categories, r.name AS country,
       r.country_code AS legacy_code, c.country_code
FROM ({categorised_rows_sql(("country AS name",))}) r LEFT JOIN country_codes c ON c.country = r.name
"""
