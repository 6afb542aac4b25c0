"""Normal forms and labels for amenity names and theme codes.

All functions map a string Column to a string Column with Spark built-ins, so
they run inside whole-stage code generation and work element-wise inside
``transform`` over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed note and the white space before it, e.g. " (on request)".
NOTE_PATTERN = r"\s*\([^)]*\)"
# A run of separators that a snake key collapses into one underscore.
SEPARATOR_RUN_PATTERN = r"[ /_-]+"


def snake_key(c: Column) -> Column:
    """Snake key: trim spaces, drop ``(...)`` notes, collapse ``[ /_-]+`` to ``_``, lower-case.

    ``Coffee/tea maker`` -> ``coffee_tea_maker``; ``Housekeeping (on request)``
    -> ``housekeeping``.  Other punctuation and edge underscores are kept.
    """
    c = F.trim(c)
    c = F.regexp_replace(c, NOTE_PATTERN, "")
    c = F.regexp_replace(c, SEPARATOR_RUN_PATTERN, "_")
    return F.lower(c)


def light_key(c: Column) -> Column:
    """Light key: lower-case and replace each space with ``_``; nothing else."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def display_label(c: Column) -> Column:
    """Label rebuilt from a key: ``coffee_tea_maker`` -> ``Coffee Tea Maker``."""
    return F.initcap(F.replace(c, F.lit("_"), F.lit(" ")))


def theme_label(c: Column) -> Column:
    """Theme label: delete underscores, then title-case (``HOT_TUB`` -> ``Hottub``)."""
    return F.initcap(F.replace(c, F.lit("_"), F.lit("")))


def themes_text(themes: Column) -> Column:
    """Theme codes joined with ``", "`` and title-cased; a NULL list gives ``""``."""
    return F.initcap(F.concat_ws(", ", themes))


def snake_keys(arr: Column) -> Column:
    """``snake_key`` of every element.  Patterns only run on elements that hold a
    bracket or several separators in a row, which most do not."""
    def plain(x: Column) -> Column:
        for separator in " /-":
            x = F.replace(x, F.lit(separator), F.lit("_"))
        return F.lower(x)

    arr = F.transform(arr, lambda x: F.trim(x))
    arr = F.transform(arr, lambda x: F.when(F.contains(x, F.lit("(")),
                                            F.regexp_replace(x, NOTE_PATTERN, "")).otherwise(x))
    arr = F.transform(arr, plain)
    return F.transform(arr, lambda x: F.when(F.contains(x, F.lit("__")),
                                             F.regexp_replace(x, "__+", "_")).otherwise(x))


def light_keys(arr: Column) -> Column:
    return F.transform(arr, light_key)


def display_labels(arr: Column) -> Column:
    return F.transform(arr, display_label)


def title_case_elements(arr: Column) -> Column:
    return F.transform(arr, F.initcap)


def non_empty(arr: Column) -> Column:
    """Drop NULL and empty-string elements."""
    return F.filter(arr, lambda x: x.isNotNull() & (x != F.lit("")))


def array_to_text(arr: Column, sep: str = ",") -> Column:
    """Serialise an array with a bare separator; empty elements are kept."""
    return F.concat_ws(sep, arr)
