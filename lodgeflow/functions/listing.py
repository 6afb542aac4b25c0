"""Listing lines: JSON parsing with a declared all-text schema, validation rules
and typed fields.

A listing line is parsed once with ``from_json``; every field is text so a
number keeps its digits.  A line that is blank, truncated or not a JSON object
yields no record and is routed to quarantine by the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.ids import property_key, trim_ws
from lodgeflow.schemas import LISTING_RECORD_SCHEMA

# Day-first update time as sent by the listing feed.
UPDATE_TIME_PATTERN = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})$"
# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
CURRENCY_PATTERN = r"^[A-Za-z]{3}$"

# A JSON number that is the value of a key.
NUMBER_VALUE_PATTERN = (r'((?<!\\)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
                        r'(?=\s*[,}])')
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Closes the list that a line is read in; a line can't reach it with a bracket of its own.
_END = "_end"
_TOP_LEVEL = T.ArrayType(T.StructType([
    T.StructField(name, T.StringType()) for name in [*LISTING_RECORD_SCHEMA.fieldNames(), _END]]))


def parse_record(line: Column) -> Column:
    """The line read with the declared listing schema; NULL unless it is exactly one
    JSON object.

    Numbers are quoted first, so they keep their literal text.  The line is read
    as the first of two objects in a list, which shows trailing text and further objects.
    Nested objects are read from their text in a second step: a plain value in
    their place only leaves their own fields NULL.
    """
    quoted = F.regexp_replace(line, NUMBER_VALUE_PATTERN, '$1"$2"')
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"{_END}":"1"}}]')), _TOP_LEVEL, _JSON_OPTIONS)

    def record(objects: Column) -> Column:
        top = objects[0]
        fields = [F.from_json(top[f.name], f.dataType, _JSON_OPTIONS).alias(f.name)
                  if isinstance(f.dataType, T.StructType) else top[f.name].alias(f.name)
                  for f in LISTING_RECORD_SCHEMA]
        alone = (F.size(objects) == 2) & top.isNotNull() & objects[1][_END].isNotNull()
        return F.when(alone, F.struct(*fields))

    # The list is bound to a variable, so the line is parsed once.
    return F.transform(F.array(found), record)[0]


def is_object(rec: Column) -> Column:
    """True when the line parsed as one JSON object."""
    return rec.isNotNull()


def day_first_timestamp(text: Column) -> Column:
    """``dd-MM-yyyy HH:mm:ss`` as timestamp_ntz; NULL when the text does not match
    or names no real date.  Zone-free, whatever the session time zone."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, UPDATE_TIME_PATTERN, i).cast("int")

    return F.when(
        text.rlike(UPDATE_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6)),
    )


def plain_decimal(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def clean_currency(text: Column) -> Column:
    """Trimmed, upper-cased currency when it is three ASCII letters, else NULL."""
    t = F.upper(trim_ws(text))
    return F.when(t.rlike(CURRENCY_PATTERN), t)


def decimal_text(number: Column) -> Column:
    """A double as its shortest decimal text, never with an exponent."""
    short = number.cast("string")
    long = F.regexp_replace(number.try_cast("decimal(38,16)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(short.contains("E"), F.coalesce(long, short)).otherwise(short)


def decimal_number(text: Column) -> Column:
    """Text read as a decimal number (stars); NULL when it is not a number."""
    return trim_ws(text).try_cast("double")


def listing_columns(rec: Column) -> dict[str, Column]:
    """Commonly used typed fields of a parsed record."""
    return {
        "raw_id": rec["propertyId"]["expedia"],
        "property_key": property_key(rec["propertyId"]["expedia"]),
        "updated_at": day_first_timestamp(rec["lastUpdated"]),
        "star_rating": rec["starRating"],
        "currency": rec["referencePrice"]["currency"],
        "price": plain_decimal(rec["referencePrice"]["value"]),
        "chain_name": rec["chainAndBrand"]["chainName"],
        "country": rec["country"],
    }
