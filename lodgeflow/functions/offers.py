"""Room-offer ``<unit>`` elements parsed from XML text with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.ids import trim_ws
from lodgeflow.schemas import OFFER_UNIT_SCHEMA

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "true",
}


# Comments and CDATA sections, whose text must not be taken for tags.  Of a CDATA
# section one character stays, since it is text where none may be.
_NO_TAGS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\](>)"
# What may stand before a unit: white space and the XML declaration.
_START = r"^\s*(<\?xml\s[^<>]*\?>\s*)?<unit\b"


def parse_unit(xml: Column) -> Column:
    """One ``<unit>`` as a struct; malformed XML sets ``_corrupt_record``.

    The XML reader skips what stands before the first unit and stops at its end,
    so text with other elements or words beside the unit gives NULL.
    """
    tags = F.regexp_replace(xml, _NO_TAGS, "$1")
    ends = (F.regexp_count(tags, F.lit(r"</unit\s*>")) == 1) & tags.rlike(r"</unit\s*>\s*$")
    return F.when(tags.rlike(_START) & (ends | tags.rlike(r"<unit\b[^<>]*/>\s*$")),
                  F.from_xml(xml, OFFER_UNIT_SCHEMA, _XML_OPTIONS))


def is_well_formed(unit: Column) -> Column:
    return unit.isNotNull() & unit["_corrupt_record"].isNull()


def unit_id(unit: Column) -> Column:
    """The id attribute as bigint, NULL when it is not an integer."""
    text = trim_ws(unit["_id"])
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def amenity_texts(unit: Column) -> Column:
    """Texts of the ``<amenity>`` children, trimmed, in document order; [] when none."""
    return F.transform(F.coalesce(unit["amenities"]["amenity"], F.array().cast("array<string>")),
                       trim_ws)


def description_texts(unit: Column) -> Column:
    texts = F.coalesce(unit["description"]["text"],
                       F.array().cast("array<struct<_VALUE:string,_language:string>>"))
    return F.transform(texts, lambda t: trim_ws(t["_VALUE"]))


def description_languages(unit: Column) -> Column:
    texts = F.coalesce(unit["description"]["text"],
                       F.array().cast("array<struct<_VALUE:string,_language:string>>"))
    return F.transform(texts, lambda t: t["_language"])


def title_text(unit: Column) -> Column:
    return F.try_element_at(unit["title"]["text"], F.lit(1))["_VALUE"]
