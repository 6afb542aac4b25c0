"""Per-property state: current snapshot, feed validation, joined profiles,
amenity change log and chain profiles.

Latest-record choices are ``max_by`` aggregations; the change log pairs each
record with its predecessor through the time-bucketed neighbour operator; the
two feeds meet in one join on the 64-bit property key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import nested, text
from lodgeflow.functions.ids import property_key, trim_ws
from lodgeflow.operators.categories import categorize_keys, mapping_last
from lodgeflow.operators.countries import broadcast_if_small, join_country_code
from lodgeflow.operators.ordering import day_bucket, latest_per_key, with_previous
from lodgeflow.plans import sql_parts
from lodgeflow.plans.listings import latest_versions, listing_objects, valid_versions
from lodgeflow.session import fresh_dir
from lodgeflow.sources.feeds import DataFolder
from lodgeflow.tables.catalog import (append_table, drop_external_table, read_table,
                                      recreate_table, save_table)
from lodgeflow.tables.snapshots import commit_snapshot, current_state, is_merged

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("property_key", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("n_amenities", T.IntegerType()),
    T.StructField("versions", T.LongType()),
])
_SNAPSHOT_VALUES = ["received_at", "source_file", "country", "n_amenities"]


def _snapshot_order() -> list:
    """Latest receipt, then greatest file, then most amenities; the country (NULL
    as empty) only separates records that the feed should never tie."""
    return [F.col("received_at"), F.col("source_file"), F.col("n_amenities"),
            F.coalesce(F.col("country"), F.lit(""))]


def _keyed_records(feed: DataFrame) -> DataFrame:
    return feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                       "received_at", "source_file", "country",
                       nested.element_count(feed).alias("n_amenities"))


def merge_snapshot(spark: SparkSession, table: str, root: str, feed: DataFrame,
                   batch_id: str) -> DataFrame:
    """Merge feed records into the per-property snapshot; a batch merged before changes nothing."""
    if is_merged(spark, table, batch_id):
        return spark.table(table)
    keyed = _keyed_records(feed).where(F.col("property_key").isNotNull())
    incoming = latest_per_key(keyed, ["property_key"], _snapshot_order(),
                              _SNAPSHOT_VALUES, count_as="versions")
    both = current_state(spark, table, SNAPSHOT_SCHEMA).unionByName(incoming)
    merged = (both.groupBy("property_key")
              .agg(F.max_by(F.struct(*_SNAPSHOT_VALUES), F.struct(*_snapshot_order())).alias("v"),
                   F.sum("versions").alias("versions"))
              .select("property_key", "v.*", "versions"))
    return commit_snapshot(spark, table, root, merged, batch_id)


def property_amenities_latest(spark: SparkSession, data_dir: str,
                              table: str = "property_snapshot") -> DataFrame:
    """Merge the whole feed into the snapshot table twice; the second merge adds nothing."""
    feed = DataFolder(spark, data_dir).amenities()
    root = fresh_dir(spark, table)
    drop_external_table(spark, table)
    for _ in range(2):
        merge_snapshot(spark, table, root, feed, "whole-feed")
    return spark.table(table).select(*SNAPSHOT_SCHEMA.fieldNames())


FEED_QUARANTINE_DDL = ("raw_id string, country string, source_file string, "
                       "received_at timestamp_ntz, reason string")


def amenity_feed_quarantine(spark: SparkSession, data_dir: str,
                            clean: str = "amenity_feed_clean",
                            quarantine: str = "amenity_feed_rejected") -> DataFrame:
    """Route each feed row to the clean table (unchanged) or to quarantine with the
    first failing reason; returns the quarantined rows."""
    d = DataFolder(spark, data_dir)
    feed = d.amenities()
    known = broadcast_if_small(d.country_codes().select(F.col("country").alias("_known")))
    checked = feed.join(known, F.col("country") == F.col("_known"), "left")
    raw = F.col("propertyId.expedia")
    reason = (F.when(F.col("propertyId").isNull() | raw.isNull(), F.lit("missing_id"))
              .when(~trim_ws(raw).rlike(r"^[0-9]+$"), F.lit("invalid_id"))
              .when(F.col("country").isNull(), F.lit("missing_country"))
              .when(F.col("_known").isNull(), F.lit("unknown_country")))
    checked = checked.withColumn("reason", reason).drop("_known")
    save_table(spark, checked.where(F.col("reason").isNull()).drop("reason"), clean, fresh_dir(spark, clean))
    recreate_table(spark, quarantine, FEED_QUARANTINE_DDL, fresh_dir(spark, quarantine))
    append_table(spark, checked.where(F.col("reason").isNotNull())
                 .withColumn("raw_id", raw), quarantine)
    return read_table(spark, quarantine)


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per property key in either feed: latest amenity record joined with the
    latest listing version."""
    d = DataFolder(spark, data_dir)
    feed = d.amenities()
    records = feed.select(
        property_key(F.col("propertyId.expedia")).alias("property_key"), "received_at",
        "source_file", F.col("country").alias("a_country"),
        nested.element_count(feed).alias("n"),
        F.concat(nested.struct_elements(feed, "roomAmenities"),
                 nested.struct_elements(feed, "propertyAmenities")).alias("els"))
    # Records equal in receipt, file and size are told apart by their content,
    # so the choice never depends on row order.
    order = [F.col("received_at"), F.col("source_file"), F.col("n"),
             F.coalesce(F.col("a_country"), F.lit("")), F.array_join("els", "\u0001")]
    latest_rec = latest_per_key(records.where(F.col("property_key").isNotNull()),
                                ["property_key"], order, ["a_country", "els"])
    latest_rec = latest_rec.withColumn("keys", text.snake_keys(F.col("els")))
    latest_rec = categorize_keys(latest_rec, "keys", "cats", mapping_last(d.mapping()))
    latest_rec = latest_rec.select("property_key", "a_country",
                                   F.array_sort("cats").alias("categories"),
                                   F.lit(True).alias("has_amenities"))
    lst = latest_versions(valid_versions(d.listings())).select(
        "property_key", F.col("country").alias("l_country"), "star_rating", "price",
        "currency", "chain_name", F.lit(True).alias("has_listing"))
    both = latest_rec.join(lst, "property_key", "full")
    both = join_country_code(both, d.country_codes(), "a_country", "a_code")
    both = join_country_code(both, d.country_codes(), "l_country", "l_code")
    return both.select(
        "property_key", F.coalesce("a_code", "l_code").alias("country_code"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        "star_rating", "price", "currency", "chain_name",
        F.coalesce("has_amenities", F.lit(False)).alias("has_amenities"),
        F.coalesce("has_listing", F.lit(False)).alias("has_listing"))


def property_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added and removed between consecutive distinct records of each property."""
    feed = DataFolder(spark, data_dir).amenities()
    keys = F.array_sort(F.array_distinct(text.non_empty(text.snake_keys(
        nested.all_elements(feed)))))
    recs = (feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                        "received_at", "source_file", keys.alias("keys"))
            .where(F.col("property_key").isNotNull())
            .distinct())
    prev = with_previous(recs, ["property_key"],
                         [F.col("received_at"), F.col("source_file"), F.array_join("keys", ",")],
                         ["keys"], day_bucket(F.col("received_at")))
    changed = prev.where(F.col("prev_keys").isNotNull()
                         & (F.col("prev_keys") != F.col("keys")))
    return changed.select("property_key", "received_at", "source_file",
                          F.array_sort(F.array_except("keys", "prev_keys")).alias("added"),
                          F.array_sort(F.array_except("prev_keys", "keys")).alias("removed"))


def property_chains(listings: DataFrame) -> DataFrame:
    """Per property key, its most frequent non-null chain name (ties: smallest name)."""
    objs = listing_objects(listings)
    named = objs.select(property_key(F.col("rec")["propertyId"]["expedia"]).alias("property_key"),
                        F.col("rec")["chainAndBrand"]["chainName"].alias("chain_name"))
    counts = (named.where(F.col("property_key").isNotNull() & F.col("chain_name").isNotNull())
              .groupBy("property_key", "chain_name").agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy("property_key")
            .agg(F.min_by("chain_name", F.struct(-F.col("n"), F.col("chain_name")))
                 .alias("chain_name")))


def chain_amenity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain and category: share of the chain's properties offering the category."""
    d = DataFolder(spark, data_dir)
    feed = d.amenities()
    rows = feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                       text.snake_keys(nested.all_elements(feed)).alias("keys"))
    rows = categorize_keys(rows.where(F.col("property_key").isNotNull()), "keys", "cats",
                           mapping_last(d.mapping()))
    chains = property_chains(d.listings())
    props = rows.join(chains, "property_key")
    per_cat = (props.select("chain_name", "property_key", F.explode("cats").alias("category"))
               .groupBy("chain_name", "category")
               .agg(F.count_distinct("property_key").alias("properties")))
    per_chain = (props.groupBy("chain_name")
                 .agg(F.count_distinct("property_key").alias("chain_properties")))
    return (per_cat.join(per_chain, "chain_name")
            .withColumn("share", F.col("properties") / F.col("chain_properties")))


AMENITY_FEED_QUARANTINE_SQL = """
WITH c AS (
  SELECT propertyId.expedia AS raw_id, a.country, source_file, received_at,
         CASE WHEN propertyId IS NULL OR propertyId.expedia IS NULL THEN 'missing_id'
              WHEN NOT regexp_full_match(regexp_replace(propertyId.expedia, '^\\s+|\\s+$', '', 'g'),
                                         '[0-9]+') THEN 'invalid_id'
              WHEN a.country IS NULL THEN 'missing_country'
              WHEN k.country IS NULL THEN 'unknown_country' END AS reason
  FROM lodging_amenities a LEFT JOIN country_codes k ON k.country = a.country)
SELECT * FROM c WHERE reason IS NOT NULL
"""

PROPERTY_AMENITIES_LATEST_SQL = f"""
WITH r AS (SELECT {sql_parts.property_key('propertyId.expedia')} AS pk, received_at, source_file,
                  country, CAST(len({sql_parts.ALL_ELEMENTS}) AS INTEGER) AS n
           FROM lodging_amenities)
SELECT pk AS property_key, pick.received_at, pick.source_file, pick.country,
       pick.n AS n_amenities, versions
FROM (SELECT pk, arg_max(struct_pack(received_at := received_at, source_file := source_file,
                                     country := country, n := n),
                         struct_pack(r := received_at, f := source_file, n := n,
                                     c := coalesce(country, ''))) AS pick,
             count(*) AS versions
      FROM r WHERE pk IS NOT NULL GROUP BY pk)
"""

PROPERTY_CHANGE_LOG_SQL = f"""
WITH r AS (
  SELECT DISTINCT {sql_parts.property_key('propertyId.expedia')} AS pk, received_at, source_file,
         list_sort(list_distinct(list_filter(list_transform({sql_parts.ALL_ELEMENTS},
                   lambda t: {sql_parts.snake('t')}), lambda x: x <> ''))) AS ks
  FROM lodging_amenities),
w AS (SELECT pk, received_at, source_file, ks,
             lag(ks) OVER (PARTITION BY pk ORDER BY received_at, source_file,
                           array_to_string(ks, ',')) AS prev
      FROM r WHERE pk IS NOT NULL)
SELECT pk AS property_key, received_at, source_file,
       list_sort(list_filter(ks, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(ks, x))) AS removed
FROM w WHERE prev IS NOT NULL AND prev <> ks
"""

CHAIN_AMENITY_PROFILE_SQL = f"""
WITH {sql_parts.MAPPING_VALUES_CTE},
{sql_parts.MAPPING_LAST_MAP_CTE},
chains AS (
  SELECT pk, arg_min(chain_name, struct_pack(n := -n, c := chain_name)) AS chain_name
  FROM (SELECT {sql_parts.property_key("json_extract_string(line, '$.propertyId.expedia')")} AS pk,
               json_extract_string(line, '$.chainAndBrand.chainName') AS chain_name,
               count(*) AS n
        FROM listing_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
        GROUP BY ALL) c
  WHERE pk IS NOT NULL AND chain_name IS NOT NULL GROUP BY pk),
rows AS (
  SELECT {sql_parts.property_key('propertyId.expedia')} AS pk,
         list_transform({sql_parts.ALL_ELEMENTS}, lambda t: {sql_parts.snake('t')}) AS ks
  FROM lodging_amenities),
cats AS (SELECT pk, {sql_parts.last_wins('ks')} AS cs FROM rows CROSS JOIN mapping_last ml
         WHERE pk IS NOT NULL),
props AS (SELECT c.chain_name, cats.pk, cats.cs FROM cats JOIN chains c USING (pk)),
pc AS (SELECT chain_name, unnest(cs) AS category, pk FROM props),
per_cat AS (SELECT chain_name, category, count(DISTINCT pk) AS properties FROM pc GROUP BY ALL),
per_chain AS (SELECT chain_name, count(DISTINCT pk) AS chain_properties FROM props GROUP BY ALL)
SELECT chain_name, category, properties, chain_properties, properties / chain_properties AS share
FROM per_cat JOIN per_chain USING (chain_name)
"""

PROPERTY_PROFILE_SQL = f"""
WITH {sql_parts.MAPPING_VALUES_CTE},
{sql_parts.MAPPING_LAST_MAP_CTE},
rec AS (
  SELECT {sql_parts.property_key('propertyId.expedia')} AS pk, received_at, source_file,
         country, list_concat({sql_parts.ROOM_ELEMENTS}, {sql_parts.PROP_ELEMENTS}) AS els
  FROM lodging_amenities),
latest_rec AS (
  SELECT pk, arg_max(struct_pack(country := country, els := els),
                     struct_pack(r := received_at, f := source_file, n := len(els),
                                 c := coalesce(country, ''),
                                 t := array_to_string(els, chr(1)))) AS pick
  FROM rec WHERE pk IS NOT NULL GROUP BY pk),
amen AS (
  SELECT pk, pick.country AS a_country,
         list_sort({sql_parts.last_wins(f"list_transform(pick.els, lambda t: {sql_parts.snake('t')})")})
           AS categories
  FROM latest_rec CROSS JOIN mapping_last ml),
objs AS (
  SELECT source_file, line_no, received_at,
         json_extract_string(line, '$.propertyId.expedia') AS raw_id,
         json_extract_string(line, '$.lastUpdated') AS last_updated,
         json_extract_string(line, '$.starRating') AS star_rating,
         json_extract_string(line, '$.referencePrice.currency') AS currency,
         json_extract_string(line, '$.referencePrice.value') AS price_text,
         json_extract_string(line, '$.chainAndBrand.chainName') AS chain_name,
         json_extract_string(line, '$.country') AS country
  FROM listing_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
v AS (
  SELECT *, {sql_parts.property_key('raw_id')} AS pk,
         CASE WHEN regexp_full_match(last_updated,
                   '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(last_updated, '%d-%m-%Y %H:%M:%S') END AS updated_at,
         CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(price_text AS DOUBLE) END AS price
  FROM objs),
lst AS (
  SELECT pk, arg_max(struct_pack(country := country, star_rating := star_rating, price := price,
                                 currency := currency, chain_name := chain_name),
                     struct_pack(u := updated_at, r := received_at, f := source_file,
                                 n := line_no)) AS pick
  FROM v WHERE pk IS NOT NULL AND updated_at IS NOT NULL GROUP BY pk)
SELECT coalesce(a.pk, l.pk) AS property_key,
       coalesce(ca.country_code, cl.country_code) AS country_code,
       coalesce(a.categories, []) AS categories,
       l.pick.star_rating AS star_rating, l.pick.price AS price, l.pick.currency AS currency,
       l.pick.chain_name AS chain_name, a.pk IS NOT NULL AS has_amenities,
       l.pk IS NOT NULL AS has_listing
FROM amen a FULL JOIN lst l ON a.pk = l.pk
LEFT JOIN country_codes ca ON ca.country = a.a_country
LEFT JOIN country_codes cl ON cl.country = l.pick.country
"""
