"""Declared schemas of the three feeds and the lookups.

Feeds are read with these schemas instead of inferring them: inference costs an
extra pass over the data, depends on which rows happen to be present (a group
missing from a file vanishes from the schema, an XML child that never repeats
becomes a scalar) and silently adds a ``_corrupt_record`` column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Amenity groups of the property struct, in the alphabetical order the feed uses.
PROPERTY_GROUPS = [
    "ACCESSIBILITY", "ACTIVITIES_NEARBY", "BATHROOMS", "BEACH", "BEDROOM",
    "BUSINESS_SERVICES", "CLIMATE_CONTROL", "CONVENIENCES", "DINING",
    "ENTERTAINMENT", "FAMILY_FRIENDLY", "FOOD_AND_DRINK", "GENERAL",
    "GUEST_SERVICES", "INTERNET", "KITCHEN", "LANGS_SPOKEN", "LAUNDRY",
    "LIVING_SPACES", "LOCATION_HIGHLIGHTS", "MORE", "OUTDOOR", "OUTDOORS",
    "PARKING", "PETS", "POOL/SPA", "SAFETY", "SERVICES_AND_CONVENIENCES", "SKI",
    "SPA", "SUITABILITY/ACCESSIBILITY", "THINGS_TO_DO", "WORKSPACES",
]

# Amenity groups of the room struct, in the order the feed uses.
ROOM_GROUPS = [
    "BATHROOM", "BEDROOM", "ENTERTAINMENT", "FOOD_AND_DRINK", "MORE", "OUTDOOR_SPACE",
]

_STRINGS = T.ArrayType(T.StringType())


def _groups_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, _STRINGS) for n in names])


AMENITY_FEED_SCHEMA = T.StructType([
    T.StructField("propertyId", T.StructType([T.StructField("expedia", T.StringType())])),
    T.StructField("country", T.StringType()),
    T.StructField("popularAmenities", _STRINGS),
    T.StructField("propertyAmenities", _groups_struct(PROPERTY_GROUPS)),
    T.StructField("roomAmenities", _groups_struct(ROOM_GROUPS)),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Raw amenity records as JSON Lines, without the delivery columns.
AMENITY_RECORD_SCHEMA = T.StructType(AMENITY_FEED_SCHEMA.fields[:5])

LISTING_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# Every listing field is read as text: a JSON number keeps its digits, so ids,
# stars and prices can be validated and cast explicitly afterwards.
LISTING_RECORD_SCHEMA = T.StructType([
    T.StructField("propertyId", T.StructType([T.StructField("expedia", T.StringType())])),
    T.StructField("lastUpdated", T.StringType()),
    T.StructField("starRating", T.StringType()),
    T.StructField("referencePrice", T.StructType([
        T.StructField("currency", T.StringType()),
        T.StructField("value", T.StringType()),
    ])),
    T.StructField("chainAndBrand", T.StructType([
        T.StructField("brandId", T.StringType()),
        T.StructField("brandName", T.StringType()),
        T.StructField("chainId", T.StringType()),
        T.StructField("chainName", T.StringType()),
    ])),
    T.StructField("country", T.StringType()),
])

OFFER_UNITS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("unit_xml", T.StringType()),
])

_TEXTS = T.StructType([T.StructField("text", T.ArrayType(T.StructType([
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_language", T.StringType()),
])))])

# One <unit> element.  Repeated children are declared as arrays so that a unit
# with a single <amenity> or <text> child has the same shape as one with many.
OFFER_UNIT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("title", _TEXTS),
    T.StructField("description", _TEXTS),
    T.StructField("amenities", T.StructType([T.StructField("amenity", _STRINGS)])),
    T.StructField("_corrupt_record", T.StringType()),
])

CATEGORY_MAPPING_SCHEMA = T.StructType([
    T.StructField("amenity", T.StringType()),
    T.StructField("categories_json", T.StringType()),
])

COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

CURRENCY_RATES_SCHEMA = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("usd_per_unit", T.DoubleType()),
])

OFFER_PROPERTIES_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
])
