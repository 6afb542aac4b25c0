"""Room-offer jobs over XML ``<unit>`` elements delivered one per row.

Each unit is parsed once with a declared schema (so a single ``<amenity>`` or
``<text>`` child still reads as a list) on the executors; malformed units are
routed to quarantine with their file name instead of failing the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import offers as ofx
from lodgeflow.functions import text
from lodgeflow.operators.categories import categorize_keys, mapping_last
from lodgeflow.session import fresh_dir
from lodgeflow.sources.feeds import DataFolder
from lodgeflow.tables.catalog import append_table, recreate_table

UNIT_QUARANTINE_DDL = "source_file string, received_at timestamp_ntz, unit_xml string"


def parsed_units(units: DataFrame) -> DataFrame:
    """Offer rows with ``u``, the unit parsed with the declared schema."""
    return units.select("source_file", "received_at", "unit_xml",
                        ofx.parse_unit(F.col("unit_xml")).alias("u"))


def well_formed_units(units: DataFrame) -> DataFrame:
    """Offer rows whose XML is well formed."""
    return parsed_units(units).where(ofx.is_well_formed(F.col("u")))


def amenity_counts_of(parsed: DataFrame) -> DataFrame:
    """Unit id, amenity texts and their number."""
    u = F.col("u")
    return (parsed.select(ofx.unit_id(u).alias("unit_id"),
                          ofx.amenity_texts(u).alias("amenities"))
            .withColumn("amenities_count", F.size("amenities")))


def offer_amenity_counts(spark: SparkSession, data_dir: str,
                         quarantine: str = "offer_units_malformed") -> DataFrame:
    """Amenity children per unit; malformed units go to a quarantine table."""
    parsed = parsed_units(DataFolder(spark, data_dir).offers()).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(~ofx.is_well_formed(F.col("u")))
        recreate_table(spark, quarantine, UNIT_QUARANTINE_DDL, fresh_dir(spark, quarantine))
        append_table(spark, bad, quarantine)
        out = amenity_counts_of(parsed.where(ofx.is_well_formed(F.col("u"))))
        path = fresh_dir(spark, "offer_amenity_counts")
        out.write.mode("errorifexists").parquet(path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(path)


def offer_localized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's title and description texts with their languages."""
    units = well_formed_units(DataFolder(spark, data_dir).offers())
    u = F.col("u")
    return units.select(ofx.unit_id(u).alias("unit_id"), ofx.title_text(u).alias("title"),
                        ofx.description_texts(u).alias("description_texts"),
                        ofx.description_languages(u).alias("description_languages"))


def offer_amenity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snake keys of each unit's amenities and their last-wins categories."""
    d = DataFolder(spark, data_dir)
    units = well_formed_units(d.offers())
    u = F.col("u")
    rows = units.select(ofx.unit_id(u).alias("unit_id"),
                        text.snake_keys(ofx.amenity_texts(u)).alias("keys"))
    return categorize_keys(rows, "keys", "categories", mapping_last(d.mapping()))


def offer_language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per description language: units, texts and mean text length; plus ``none``
    for units without any description text."""
    units = well_formed_units(DataFolder(spark, data_dir).offers())
    u = F.col("u")
    per_unit = (units.select(ofx.unit_id(u).alias("unit_id"),
                             ofx.description_texts(u).alias("texts"),
                             ofx.description_languages(u).alias("langs"))
                .where(F.col("unit_id").isNotNull())
                .dropDuplicates(["unit_id"]))
    texts = per_unit.select("unit_id", F.inline(F.arrays_zip("texts", "langs")))
    by_language = (texts.groupBy(F.col("langs").alias("language"))
                   .agg(F.count_distinct("unit_id").alias("units"),
                        F.count(F.lit(1)).alias("texts"),
                        F.avg(F.length("texts")).alias("avg_chars")))
    none = (per_unit.where(F.size("texts") == 0)
            .agg(F.count(F.lit(1)).alias("units"))
            .select(F.lit("none").alias("language"), "units", F.lit(0).cast("bigint")
                    .alias("texts"), F.lit(None).cast("double").alias("avg_chars")))
    return by_language.unionByName(none)
