"""Hand-worked rows: four small properties and a seven-key mapping.

The properties and mapping are made up for the test.  They cover a struct with
no room amenities (the empty last token), an empty struct on both sides, a name
holding a comma inside brackets, a repeated NULL element and a key mapped to an
empty list.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators.categories import (categorize_by_join, categorize_keys, mapping_last,
                                            mapping_pairs, mapping_values)
from lodgeflow.plans.property_amenities import property_amenity_rows
from lodgeflow.schemas import AMENITY_FEED_SCHEMA

MAPPING = {
    "wifi_available": "Internet",
    "hair_dryer": ["Bathroom", "Grooming"],
    "oven": ["Kitchen", "Appliances"],
    "coffee_tea_maker": "Kitchen",
    "housekeeping": "Services",
    "tv": "Entertainment",
    "garden": [],
}

PROPERTIES = [
    {"propertyId": {"expedia": "1"}, "country": "Brunei", "popularAmenities": ["AC", "HOT_TUB"],
     "propertyAmenities": {"INTERNET": ["WiFi available"], "KITCHEN": ["Oven", "Coffee/tea maker"]},
     "roomAmenities": {"BATHROOM": ["Hair dryer"]}},
    {"propertyId": {"expedia": "2"}, "country": "Namibia", "popularAmenities": ["AC"],
     "propertyAmenities": {"GUEST_SERVICES": ["Housekeeping (on request)"], "OUTDOOR": ["Garden"]},
     "roomAmenities": None},
    {"propertyId": {"expedia": "3"}, "country": "Atlantis", "popularAmenities": None,
     "propertyAmenities": None, "roomAmenities": None},
    {"propertyId": {"expedia": "4"}, "country": "France", "popularAmenities": [],
     "propertyAmenities": {"GENERAL": ["1,000 sq ft", "Pool (heated, indoor)"]},
     "roomAmenities": {"ENTERTAINMENT": ["TV", None, "TV"]}},
]

LEGACY = [("Brunei", "BR"), ("Namibia", "NA"), ("France", "FR")]


@pytest.fixture(scope="module")
def feed(spark):
    lines = spark.createDataFrame([(json.dumps(p),) for p in PROPERTIES], "j string")
    return lines.select(F.from_json("j", AMENITY_FEED_SCHEMA).alias("r")).select("r.*")


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame([(k, json.dumps(v)) for k, v in MAPPING.items()],
                                 "amenity string, categories_json string")


def by_id(df, id_col):
    return {r[id_col]: r for r in df.collect()}


def test_categorised_rows(spark, feed, mapping):
    codes = spark.createDataFrame(LEGACY, "country string, country_code string")
    rows = by_id(property_amenity_rows(feed, mapping, codes), "property_id")
    assert rows["1"]["themes"] == "Ac, Hot_tub"
    assert rows["1"]["amenities"] == ["Wifi Available", "Oven", "Coffee Tea Maker", "Hair Dryer"]
    assert rows["1"]["amenities_count"] == 4
    assert rows["1"]["categories"] == ["Internet", "Appliances", "Kitchen", "Grooming"]
    assert rows["1"]["country_code"] == "BR"
    assert rows["2"]["amenities"] == ["Housekeeping", "Garden", ""]
    assert rows["2"]["amenities_count"] == 3
    assert rows["2"]["categories"] == ["Services", "Other"]
    assert rows["2"]["country_code"] == "NA"
    assert rows["3"]["themes"] == ""
    assert rows["3"]["amenities"] == ["", ""]
    assert rows["3"]["amenities_count"] == 2
    assert rows["3"]["categories"] == ["Other"]
    assert rows["3"]["country_code"] is None
    assert rows["4"]["amenities"] == ["1", "000 Sq Ft", "Pool (heated", "Indoor)", "Tv", "Tv"]
    assert rows["4"]["amenities_count"] == 5
    assert rows["4"]["categories"] == ["Other", "Entertainment"]


def test_mapping_shapes(mapping):
    values = {r["amenity"]: r for r in mapping_values(mapping).collect()}
    assert values["tv"]["value_kind"] == "string" and values["tv"]["categories"] == [
        "Entertainment"]
    assert values["garden"]["value_kind"] == "empty"
    assert values["oven"]["value_kind"] == "list"
    pairs = sorted((r["amenity"], r["pos"], r["category"]) for r in mapping_pairs(mapping).collect())
    assert ("hair_dryer", 1, "Grooming") in pairs and not [p for p in pairs if p[0] == "garden"]
    last = {r["amenity"]: r["category"] for r in mapping_last(mapping).collect()}
    assert last["oven"] == "Appliances" and "garden" not in last


def test_mapping_rejects_other_json(spark):
    bad = spark.createDataFrame([("x", "3")], "amenity string, categories_json string")
    with pytest.raises(Exception):
        mapping_values(bad).collect()


def test_lookup_and_join_forms_agree(spark, small_dir):
    from lodgeflow.functions import nested, text
    from lodgeflow.sources.feeds import DataFolder
    d = DataFolder(spark, small_dir)
    feed = d.amenities()
    keyed = feed.select(F.monotonically_increasing_id().alias("rid"),
                        text.snake_keys(nested.tokens(nested.combined_text(feed))).alias("k"))
    last = mapping_last(d.mapping())
    inline = categorize_keys(keyed, "k", "c", last).select("rid", "c")
    joined = categorize_by_join(keyed, "k", "c", last).select("rid", "c")
    assert sorted(inline.collect()) == sorted(joined.collect())
