"""Country codes for English country names.

The lookup is a small dimension.  It is broadcast only after its size has been
checked; a larger one is joined with a regular shuffle join, where AQE handles
the skew of a dominant country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.categories import literal_lookup

# Largest frame that is broadcast to every executor, in rows and in bytes of JSON text.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is small in rows and in bytes, else ``df`` unchanged."""
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = (df.select(width.alias("width")).limit(max_rows + 1)
                  .agg(F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first())
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def join_country_code(df: DataFrame, codes: DataFrame, country_col: str = "country",
                      out_col: str = "country_code") -> DataFrame:
    """Left join on the exact country name; unknown or NULL names give NULL.

    Row count is unchanged because lookup names are unique.
    """
    dim = codes.select(F.col("country").alias("_lf_country"), F.col("country_code").alias(out_col))
    dim = broadcast_if_small(dim)
    joined = df.join(dim, F.col(country_col) == F.col("_lf_country"), "left")
    return joined.drop("_lf_country")


def lookup_country_code(df: DataFrame, codes: DataFrame, country_col: str = "country",
                        out_col: str = "country_code", **limits: int) -> DataFrame:
    """The same enrichment as an in-row map lookup, with no join at all.

    Codes too many to stand in the plan (``max_entries``) are joined instead.
    """
    lookup = literal_lookup(codes, "country", "country_code", **limits)
    if lookup is None:
        return join_country_code(df, codes, country_col, out_col)
    return df.withColumn(out_col, lookup.get(F.col(country_col)))
