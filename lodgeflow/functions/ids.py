"""Property ids.

Ids arrive as text that may carry outer white space, leading zeros, a ``TMP-``
prefix or other junk.  The property key is the trimmed id read as a 64-bit
integer when only ASCII digits remain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"


def trim_ws(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def property_key(raw: Column) -> Column:
    """Trimmed all-digit id as bigint; NULL otherwise or when beyond 64-bit range."""
    t = trim_ws(raw)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def exact_numeric_key(raw: Column) -> Column:
    """Untrimmed id made only of ASCII digits, as bigint."""
    return F.when(raw.rlike(DIGITS), raw.try_cast("bigint"))


def id_status(raw: Column) -> Column:
    """First rule that applies: missing, invalid, padded, leading_zero, ok."""
    t = trim_ws(raw)
    return (F.when(raw.isNull(), F.lit("missing"))
            .when(property_key(raw).isNull(), F.lit("invalid"))
            .when(t != raw, F.lit("padded"))
            .when((F.length(t) > 1) & t.startswith("0"), F.lit("leading_zero"))
            .otherwise(F.lit("ok")))
