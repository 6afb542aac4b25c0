"""Expressions over the nested amenity structs.

An amenity struct has one ``array<string>`` field per group.  Group names are
taken from the frame's schema and visited in alphabetical order, so a feed
with more or fewer groups needs no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Splits the joined amenity text: a comma and any white space after it.
TOKEN_SPLIT_PATTERN = r",\s*"


def group_names(df: DataFrame, struct_col: str) -> list[str]:
    dtype = df.schema[struct_col].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{struct_col} is not a struct of amenity groups")
    return sorted(dtype.fieldNames())


def group_lists(struct_col: str, names: list[str]) -> list[Column]:
    return [F.col(struct_col).getField(n) for n in names]


def joined_text(struct_col: str, names: list[str]) -> Column:
    """All non-null elements of all groups joined with ``", "``; NULL struct gives ``""``."""
    return F.concat_ws(", ", *group_lists(struct_col, names))


def elements(struct_col: str, names: list[str]) -> Column:
    """All non-null elements of all groups in group order, repeats kept; NULL struct gives []."""
    return F.array_compact(F.flatten(F.array_compact(F.array(*group_lists(struct_col, names)))))


def struct_text(df: DataFrame, struct_col: str) -> Column:
    return joined_text(struct_col, group_names(df, struct_col))


def struct_elements(df: DataFrame, struct_col: str) -> Column:
    return elements(struct_col, group_names(df, struct_col))


def combined_text(df: DataFrame) -> Column:
    """Lower-cased property text, ``", "``, room text.

    With no room amenities the text ends in ``", "``, which leaves an empty
    last token after splitting.
    """
    return F.lower(F.concat_ws(", ", struct_text(df, "propertyAmenities"),
                               struct_text(df, "roomAmenities")))


def tokens(text: Column) -> Column:
    """Split wherever a comma is followed by any white space; empty pieces are kept."""
    return F.split(text, TOKEN_SPLIT_PATTERN)


def count_comma_space(text: Column) -> Column:
    """Pieces of the text split on the exact two characters ``", "``."""
    return F.size(F.split(text, ", "))


def all_elements(df: DataFrame) -> Column:
    """Non-null elements of the property groups then the room groups."""
    return F.concat(struct_elements(df, "propertyAmenities"), struct_elements(df, "roomAmenities"))


def union_groups(df: DataFrame) -> Column:
    """Distinct elements of the room groups then the property groups, first occurrence kept.

    Case-sensitive, no splitting; NULL structs, lists and elements add nothing.
    """
    return F.array_distinct(F.concat(struct_elements(df, "roomAmenities"),
                                     struct_elements(df, "propertyAmenities")))


def element_count(df: DataFrame) -> Column:
    """Number of non-null elements across both structs, repeats counted."""
    return F.size(all_elements(df))
