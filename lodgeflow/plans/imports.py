"""Imports of the feeds from the files they are delivered in.

Every line, member or element of the files becomes a row or is reported: what
can't be read goes to a table of its own, with the name of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import offers as ofx
from lodgeflow.functions.ids import trim_ws
from lodgeflow.operators.categories import mapping_values
from lodgeflow.schemas import AMENITY_FEED_SCHEMA, PROPERTY_GROUPS, ROOM_GROUPS
from lodgeflow.session import fresh_dir, written
from lodgeflow.sources import files
from lodgeflow.tables.catalog import save_table


def import_amenity_feed(spark: SparkSession, path: str, unreadable: str = "amenity_lines_unreadable") -> DataFrame:
    """Amenity records from JSON Lines files, with each struct's groups as a list in the feed's order.

    Lines that can't be read are saved as the table ``unreadable`` (``file_path, line``).
    A NULL struct gives a NULL list, and a group that is NULL or absent keeps its place.
    """
    lines = written(files.scan_jsonl_checked(spark, path, AMENITY_FEED_SCHEMA), "amenity-lines")
    save_table(spark, lines.where("record IS NULL").select("file_path", "line"), unreadable, fresh_dir(spark, unreadable))
    record = F.col("record")

    def groups(struct: str, names: list[str]) -> Column:
        return F.when(record[struct].isNotNull(), F.array(*[record[struct][name] for name in names]))

    return lines.where("record IS NOT NULL").select(
        record["propertyId"]["expedia"].alias("property_id"), record["country"].alias("country"),
        record["popularAmenities"].alias("themes"), groups("propertyAmenities", PROPERTY_GROUPS).alias("property_groups"),
        groups("roomAmenities", ROOM_GROUPS).alias("room_groups"), record["source_file"].alias("source_file"),
        record["received_at"].alias("received_at"))


def import_category_mapping(spark: SparkSession, path: str) -> DataFrame:
    """``(amenity, categories)`` from a mapping stored as one JSON object.

    A text value becomes a list of one.  A missing or unreadable document, and a
    value of another kind, are errors.
    """
    return mapping_values(files.scan_category_mapping_json(spark, path)).select("amenity", "categories")


def import_offers(spark: SparkSession, paths: str | list[str], malformed: str = "offer_elements_malformed") -> DataFrame:
    """``(unit_id, title, descriptions, amenities)`` for each ``<unit>`` of XML files.

    Malformed units are saved as the table ``malformed`` (``file_path, xml``).
    """
    units = written(files.scan_xml_elements(spark, paths, "unit").select(
        "file_path", "xml", ofx.parse_unit(F.col("xml")).alias("u")), "offer-elements")
    good = F.coalesce(ofx.is_well_formed(F.col("u")), F.lit(False))
    save_table(spark, units.where(~good).select("file_path", "xml"), malformed, fresh_dir(spark, malformed))
    return offer_records(units.where(good))


def offer_records(units: DataFrame) -> DataFrame:
    """Complete records of parsed units ``u``: absent lists are empty, and so is the text of an empty element."""
    u = F.col("u")

    def text(element: Column) -> Column:
        return F.coalesce(trim_ws(element), F.lit(""))

    none = F.array()
    title = F.try_element_at(u["title"]["text"], F.lit(1))
    descriptions = F.coalesce(u["description"]["text"], none.cast("array<struct<_VALUE:string,_language:string>>"))
    return units.select(
        u["_id"].alias("unit_id"), F.when(title.isNotNull(), text(title["_VALUE"])).alias("title"),
        F.transform(descriptions, lambda t: F.struct(t["_language"].alias("language"), text(t["_VALUE"]).alias("text")))
        .alias("descriptions"),
        F.transform(F.coalesce(u["amenities"]["amenity"], none.cast("array<string>")), text).alias("amenities"))
