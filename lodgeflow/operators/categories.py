"""The amenity-to-category mapping and the ways of assigning categories.

The mapping arrives as ``(amenity, categories_json)`` rows whose value is a
JSON string (one category) or a JSON list of strings (several, possibly
repeated, possibly empty).  It is parsed on the executors into

* ``mapping_values``: ``(amenity, value_kind, categories)``,
* ``mapping_pairs``:  one ``(amenity, pos, category)`` row per list element,
* ``mapping_last``:   ``(amenity, category)`` with the last element winning and
  keys mapped to ``[]`` dropped.

Two lookup strategies share one interface:

* For a mapping below ``MAP_LOOKUP_MAX_ENTRIES`` keys the last-wins table is
  inlined as hash-bucketed literal maps (``LiteralLookup``) and every key array
  is categorised in place with ``transform`` -- no shuffle, no explode, order
  kept for free.
* Beyond that size the keys are exploded with their positions, joined to the
  mapping (sort-merge, AQE-managed) and regrouped per distinct key array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest mapping that is inlined into the plan as a literal map.
MAP_LOOKUP_MAX_ENTRIES = 50_000

_KIND_ERROR = "category mapping value is neither a string nor a list of strings: "


def mapping_values(mapping: DataFrame) -> DataFrame:
    """``(amenity, value_kind, categories)``; a string value becomes a one-element list.

    ``value_kind`` is ``string``, ``list`` or ``empty``.  Any other JSON value
    (number, object, list with non-strings) raises an error.
    """
    v = F.parse_json(F.col("categories_json"))
    kind = F.schema_of_variant(v)
    as_list = F.variant_get(v, "$", "array<string>")
    categories = (F.when(kind == "STRING", F.array(F.variant_get(v, "$", "string")))
                  .when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), as_list)
                  .otherwise(F.raise_error(F.concat(F.lit(_KIND_ERROR), F.col("categories_json")))))
    value_kind = (F.when(kind == "STRING", F.lit("string"))
                  .when(F.size(as_list) == 0, F.lit("empty"))
                  .otherwise(F.lit("list")))
    return mapping.select("amenity", value_kind.alias("value_kind"),
                          categories.cast("array<string>").alias("categories"))


def mapping_pairs(mapping: DataFrame) -> DataFrame:
    """Every ``(amenity, pos, category)``; a key mapped to ``[]`` gives no rows."""
    return mapping_values(mapping).select(
        "amenity", F.posexplode("categories").alias("pos", "category"))


def mapping_last(mapping: DataFrame) -> DataFrame:
    """``(amenity, category)``: the last element of each value; ``[]`` keys are dropped."""
    return (mapping_values(mapping)
            .select("amenity", F.try_element_at("categories", F.lit(-1)).alias("category"))
            .where(F.col("category").isNotNull()))


class LiteralLookup:
    """A small lookup table inlined into the plan as literal maps.

    The entries are spread over hash buckets (``xxhash64(key) mod buckets``),
    one literal map per bucket, so a probe hashes the key and scans only the
    few entries of its bucket instead of every key of one large map literal.
    Nothing is shuffled or joined: every row is looked up in place.
    """

    def __init__(self, keys: list, values: list, buckets: list[int], n_buckets: int,
                 value_type: str):
        self.n_buckets = n_buckets
        grouped: list[tuple[list, list]] = [([], []) for _ in range(n_buckets)]
        for k, v, b in zip(keys, values, buckets):
            grouped[b][0].append(k)
            grouped[b][1].append(v)
        empty_keys = F.array().cast("array<string>")
        empty_values = F.array().cast(f"array<{value_type}>")
        self.maps = F.array(*[
            F.map_from_arrays(F.lit(ks) if ks else empty_keys,
                               F.lit(vs).cast(f"array<{value_type}>") if vs else empty_values)
            for ks, vs in grouped])

    def get(self, key: Column) -> Column:
        """The value for ``key``, NULL when absent."""
        bucket = (F.pmod(F.xxhash64(key), F.lit(self.n_buckets)) + 1).cast("int")
        return F.try_element_at(F.try_element_at(self.maps, bucket), key)


# Target number of entries per lookup bucket.
ENTRIES_PER_BUCKET = 4


def literal_lookup(table: DataFrame, key: str, value: str,
                   max_entries: int = MAP_LOOKUP_MAX_ENTRIES) -> LiteralLookup | None:
    """Inline a small lookup table, or None when it has more than ``max_entries``
    rows (the caller then joins instead).

    One bounded collect (at most ``max_entries + 1`` rows) both checks the size
    and fetches the entries: exactly what a broadcast join would ship to every
    executor.  Keys are hashed by Spark with the same function the probes use.
    """
    rows = (table.select(key, value, F.xxhash64(key).alias("h"))
            .limit(max_entries + 1).collect())
    if len(rows) > max_entries:
        return None
    n_buckets = max(1, -(-len(rows) // ENTRIES_PER_BUCKET))
    value_type = table.schema[value].dataType.simpleString()
    # Python's % on a positive modulus is Spark's pmod.
    return LiteralLookup([r[0] for r in rows], [r[1] for r in rows],
                         [r[2] % n_buckets for r in rows], n_buckets, value_type)


def categorize_keys(df: DataFrame, keys_col: str, out_col: str, last: DataFrame,
                    default: str | None = "Other",
                    max_entries: int = MAP_LOOKUP_MAX_ENTRIES) -> DataFrame:
    """Add ``out_col``: each key's last-wins category (``default`` when unmapped),
    distinct in first-seen order.  ``last`` is ``mapping_last`` output."""
    lookup = literal_lookup(last, "amenity", "category", max_entries)
    if lookup is not None:
        return df.withColumn(out_col, categorize_with_map(F.col(keys_col), lookup, default))
    return categorize_by_join(df, keys_col, out_col, last, default)


def categorize_with_map(keys: Column, lookup: LiteralLookup,
                        default: str | None = "Other") -> Column:
    def one(k: Column) -> Column:
        hit = lookup.get(k)
        return hit if default is None else F.coalesce(hit, F.lit(default))

    mapped = F.transform(keys, one)
    if default is None:
        mapped = F.array_compact(mapped)
    return F.array_distinct(mapped)


def categorize_by_join(df: DataFrame, keys_col: str, out_col: str, last: DataFrame,
                       default: str | None = "Other") -> DataFrame:
    """Join form of ``categorize_keys`` for mappings too large to inline.

    Each distinct key array is categorised once and joined back by its value, so
    the result doesn't depend on how rows are numbered or computed again.
    """
    lists = df.select(F.col(keys_col).alias("_lf_keys")).where(F.size("_lf_keys") > 0).distinct()
    joined = lists.select("_lf_keys", F.posexplode("_lf_keys").alias("_lf_pos", "_lf_key")).join(
        last.select(F.col("amenity").alias("_lf_key"), F.col("category").alias("_lf_cat")), "_lf_key", "left")
    cat = F.col("_lf_cat") if default is None else F.coalesce("_lf_cat", F.lit(default))
    found = (joined.where(cat.isNotNull()).groupBy("_lf_keys")
             .agg(F.array_sort(F.collect_list(F.struct("_lf_pos", cat.alias("c")))).alias("_lf_sorted")))
    none = F.when(F.col(keys_col).isNotNull(), F.array().cast("array<string>"))
    return (df.join(found, F.col(keys_col) == F.col("_lf_keys"), "left")
            .withColumn(out_col, F.coalesce(F.array_distinct(F.col("_lf_sorted.c")), none))
            .drop("_lf_keys", "_lf_sorted"))


def add_mapped_values(df: DataFrame, keys_col: str, out_col: str, values: DataFrame,
                      max_entries: int = MAP_LOOKUP_MAX_ENTRIES) -> DataFrame:
    """Add ``out_col``: for each key of an array, in order, the list of all its categories.

    Unmapped keys give NULL.  ``values`` is ``mapping_values`` output.  The arrays are
    looked up in place; only a mapping too large for that is joined, by distinct arrays.
    """
    lookup = literal_lookup(values, "amenity", "categories", max_entries)
    if lookup is not None:
        return df.withColumn(out_col, F.transform(keys_col, lookup.get))
    lists = df.select(F.col(keys_col).alias("_lf_keys")).where(F.size("_lf_keys") > 0).distinct()
    found = (lists.select("_lf_keys", F.posexplode("_lf_keys").alias("_lf_pos", "_lf_key"))
             .join(values.select(F.col("amenity").alias("_lf_key"), F.col("categories").alias("_lf_cats")), "_lf_key", "left")
             .groupBy("_lf_keys").agg(F.array_sort(F.collect_list(F.struct("_lf_pos", "_lf_cats"))).alias("_lf_sorted")))
    none = F.when(F.col(keys_col).isNotNull(), F.array().cast("array<array<string>>"))
    return (df.join(found, F.col(keys_col) == F.col("_lf_keys"), "left")
            .withColumn(out_col, F.coalesce(F.col("_lf_sorted._lf_cats"), none)).drop("_lf_keys", "_lf_sorted"))
