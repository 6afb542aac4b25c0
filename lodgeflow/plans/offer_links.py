"""Room offers joined with the properties they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import nested, text
from lodgeflow.functions import offers as ofx
from lodgeflow.functions.ids import property_key
from lodgeflow.operators.countries import join_country_code
from lodgeflow.operators.ordering import latest_per_key
from lodgeflow.plans import sql_parts
from lodgeflow.plans.offers import well_formed_units
from lodgeflow.sources.feeds import DataFolder


def _smallest_first(value: Column) -> Column:
    """A value that is greater, the earlier ``value`` comes by code points; NULL comes last."""
    return F.concat(F.transform(F.split(value, ""), lambda c: -F.ascii(c)), F.array(F.lit(1)))


def current_records(feed: DataFrame) -> DataFrame:
    """The newest amenity record of each property key, with its distinct amenities in order.

    Of records received together, the one of the greatest file counts, then the
    one with most amenities, then that of the first country.
    """
    elements = nested.all_elements(feed)
    records = feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"), "received_at", "source_file",
                          "country", F.size(elements).alias("n"), F.array_sort(F.array_distinct(elements)).alias("amenities"))
    order = [F.col("received_at"), F.col("source_file"), F.col("n"), _smallest_first(F.col("country"))]
    return latest_per_key(records.where("property_key IS NOT NULL"), ["property_key"], order,
                          ["received_at", "country", "amenities"])


def offer_property_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room-offer unit with its property's current amenity record and country."""
    d = DataFolder(spark, data_dir)
    units = well_formed_units(d.offers()).select(ofx.unit_id(F.col("u")).alias("unit_id"), "source_file")
    linked = units.join(d.offer_properties().withColumnRenamed("property_id", "property_key"), "unit_id", "left")
    records = join_country_code(current_records(d.amenities()), d.country_codes())
    status = (F.when(F.col("property_key").isNull(), "no_property").when(F.col("received_at").isNull(), "no_record")
              .otherwise("linked"))
    return linked.join(records, "property_key", "left").select(
        "unit_id", "source_file", "property_key", status.alias("link_status"),
        F.col("received_at").alias("record_received_at"), "country", "country_code",
        F.col("amenities").alias("property_amenities"))


def offer_amenity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity keys that a property's offers name but none of its amenity records has."""
    d = DataFolder(spark, data_dir)
    return amenity_gaps(well_formed_units(d.offers()), d.offer_properties(), d.amenities())


def _keys(names: Column) -> Column:
    return F.explode(F.array_distinct(text.non_empty(text.snake_keys(names)))).alias("amenity_key")


def amenity_gaps(units: DataFrame, links: DataFrame, feed: DataFrame) -> DataFrame:
    """``(property_key, amenity_key, units, has_record)`` for every key that is offered but not held.

    A unit that is sent again counts once.  A property without any record lacks
    all of its offered keys.
    """
    unit = F.col("u")
    offered = (units.select(ofx.unit_id(unit).alias("unit_id"), _keys(ofx.amenity_texts(unit))).distinct()
               .join(links.where("property_id IS NOT NULL"), "unit_id")
               .groupBy(F.col("property_id").alias("property_key"), "amenity_key").agg(F.count("*").alias("units")))
    records = feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                          nested.all_elements(feed).alias("names")).where("property_key IS NOT NULL")
    # Only properties with offers matter, which keeps most keys of the feed out of the shuffle.
    records = records.join(links.select(F.col("property_id").alias("property_key")).distinct(), "property_key", "left_semi")
    held = records.select("property_key", _keys(F.col("names"))).distinct()
    known = records.select("property_key").distinct().withColumn("has_record", F.lit(True))
    return (offered.join(held, ["property_key", "amenity_key"], "left_anti").join(known, "property_key", "left")
            .select("property_key", "amenity_key", "units", F.coalesce("has_record", F.lit(False)).alias("has_record")))


# Reference SQL (DuckDB).  Units are read by patterns, which suits the way the feed writes them.
_UNITS = """units AS (
  SELECT try_cast(regexp_extract(unit_xml, '<unit id="([^"]*)"', 1) AS BIGINT) AS unit_id, source_file, unit_xml
  FROM offer_units WHERE regexp_matches(unit_xml, '</unit>\\s*$'))"""

_RECORDS = f"""records AS (
  SELECT {sql_parts.property_key("propertyId.expedia")} AS pk, received_at, source_file, country,
         {sql_parts.ALL_ELEMENTS} AS names FROM lodging_amenities)"""

OFFER_PROPERTY_LINK_SQL = f"""
WITH {_UNITS}, {_RECORDS},
latest AS (SELECT DISTINCT ON (pk) * FROM records WHERE pk IS NOT NULL
           ORDER BY pk, received_at DESC, source_file DESC, len(names) DESC, country NULLS LAST)
SELECT u.unit_id, u.source_file, p.property_id AS property_key,
       CASE WHEN p.property_id IS NULL THEN 'no_property' WHEN r.pk IS NULL THEN 'no_record' ELSE 'linked' END AS link_status,
       r.received_at, r.country, c.country_code, list_sort(list_distinct(r.names)) AS property_amenities
FROM units u LEFT JOIN offer_properties p USING (unit_id) LEFT JOIN latest r ON r.pk = p.property_id
LEFT JOIN country_codes c ON c.country = r.country
"""

OFFER_AMENITY_GAPS_SQL = f"""
WITH {_UNITS}, {_RECORDS},
named AS (SELECT unit_id, unnest(regexp_extract_all(unit_xml, '<amenity>([^<]*)</amenity>', 1)) AS name FROM units),
offered AS (SELECT DISTINCT p.property_id AS pk, unit_id,
                   {sql_parts.snake("trim(replace(name, '&amp;', '&'))")} AS amenity_key
            FROM named JOIN offer_properties p USING (unit_id) WHERE p.property_id IS NOT NULL),
held AS (SELECT DISTINCT pk, {sql_parts.snake('name')} AS amenity_key
         FROM (SELECT pk, unnest(names) AS name FROM records))
SELECT o.pk AS property_key, o.amenity_key, count(*) AS units, o.pk IN (SELECT pk FROM records WHERE pk IS NOT NULL) AS has_record
FROM offered o ANTI JOIN held h ON h.pk = o.pk AND h.amenity_key = o.amenity_key
WHERE o.amenity_key <> '' GROUP BY o.pk, o.amenity_key
"""
