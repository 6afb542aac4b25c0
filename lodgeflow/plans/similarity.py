"""Amenity co-occurrence, frequent amenity sets, near-duplicate properties,
spelling clusters and a stratified property sample.

* Co-occurrence counts key pairs inside each property's (vocabulary-bounded)
  key set; the pair counts are combined map-side before the shuffle.
* Frequent sets are found size by size; a row is one bit for each frequent key.
* Near duplicates use MinHash with banding over distinct key sets: only sets
  sharing a band signature are compared, and every returned pair is verified
  with its exact Jaccard.
* Spelling clusters are connected components found by iterative min-label
  propagation over a spelling-to-normal-form graph, with checkpoints cutting
  the lineage between rounds.
* The sample keeps each property by a seeded hash, so it is repeatable and
  independent of partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import nested, text
from lodgeflow.functions.ids import property_key, trim_ws
from lodgeflow.operators.components import connected_components
from lodgeflow.operators.countries import join_country_code
from lodgeflow.operators.frequent_sets import frequent_sets
from lodgeflow.operators.ordering import latest_per_key
from lodgeflow.operators.sets import ordered_pairs, property_key_sets, row_keys, similar_sets
from lodgeflow.plans import sql_parts as q
from lodgeflow.session import checkpoint_root, written
from lodgeflow.sources.feeds import DataFolder


def amenity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key pairs held together by properties, single counts and Jaccard similarity."""
    sets = written(property_key_sets(DataFolder(spark, data_dir).amenities()), "property-sets")
    pairs = (ordered_pairs(sets, "keys")
             .groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("together")))
    singles = (sets.select(F.explode("keys").alias("key"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    a = singles.select(F.col("key").alias("key_a"), F.col("n").alias("count_a"))
    b = singles.select(F.col("key").alias("key_b"), F.col("n").alias("count_b"))
    out = pairs.join(a, "key_a").join(b, "key_b")
    return out.select("key_a", "key_b", "together", "count_a", "count_b",
                      (F.col("together") / (F.col("count_a") + F.col("count_b")
                                            - F.col("together"))).alias("jaccard"))


_PROPERTY_SETS_CTE = f"""ps AS (
  SELECT {q.property_key('propertyId.expedia')} AS pk, unnest({q.ALL_ELEMENTS}) AS x
  FROM lodging_amenities),
pk_keys AS (SELECT DISTINCT pk, {q.snake('x')} AS k FROM ps
            WHERE pk IS NOT NULL AND {q.snake('x')} <> '')"""

AMENITY_COOCCURRENCE_SQL = f"""
WITH {_PROPERTY_SETS_CTE},
singles AS (SELECT k, count(*) AS n FROM pk_keys GROUP BY k),
pairs AS (SELECT a.k AS key_a, b.k AS key_b, count(*) AS together
          FROM pk_keys a JOIN pk_keys b ON a.pk = b.pk AND a.k < b.k GROUP BY ALL)
SELECT key_a, key_b, together, sa.n AS count_a, sb.n AS count_b,
       together / (sa.n + sb.n - together) AS jaccard
FROM pairs JOIN singles sa ON sa.k = key_a JOIN singles sb ON sb.k = key_b
"""

# Smallest share of properties that must hold a frequent set in full.
MIN_SUPPORT = 0.1


def frequent_amenity_sets(spark: SparkSession, data_dir: str,
                          min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every key set held in full by at least ``min_support`` of the properties."""
    sets = written(property_key_sets(DataFolder(spark, data_dir).amenities()), "property-sets")
    n = sets.count()
    return frequent_sets(sets, "keys", max(1, math.ceil(min_support * n))).select(
        "items", F.size("items").alias("size"),
        F.col("freq").alias("properties"), (F.col("freq") / F.lit(n)).alias("support"))


# Key sets smaller than this never count as duplicates.
MIN_SET_SIZE = 5
# Smallest Jaccard similarity of a duplicate pair.
DUPLICATE_JACCARD = 0.8
# Banding of the MinHash signature: recall at the threshold is about 0.98.
LSH_BANDS, LSH_ROWS = 10, 5


def duplicate_property_candidates(spark: SparkSession, data_dir: str,
                                  threshold: float = DUPLICATE_JACCARD) -> DataFrame:
    """Pairs of property keys whose latest key sets have Jaccard >= ``threshold``.

    The search runs on distinct key sets: properties with the same set are
    paired directly (Jaccard 1), and only distinct sets are banded with MinHash,
    so a set shared by many properties is hashed and compared once.  Every
    returned pair carries its exact Jaccard similarity.
    """
    feed = DataFolder(spark, data_dir).amenities()
    rows = feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                       "received_at", "source_file", row_keys(feed).alias("keys"))
    rows = rows.where(F.col("property_key").isNotNull()).withColumn("n", F.size("keys"))
    latest = latest_per_key(rows, ["property_key"],
                            [F.col("received_at"), F.col("source_file"), F.col("n")], ["keys"])
    members = written(latest.where(F.size("keys") >= MIN_SET_SIZE).select(
        "property_key", F.array_sort("keys").alias("keys")), "latest-sets")
    # A set goes by the smallest of its properties.
    sets = written(members.groupBy("keys").agg(F.min("property_key").alias("set_id")), "distinct-sets")
    # Key sets take far more memory than their files suggest, so they are never broadcast.
    placed = written(members.hint("merge").join(sets, "keys").select("property_key", "set_id"), "set-members")
    a = placed.toDF("pa", "left_id").hint("merge")
    b = placed.toDF("pb", "right_id").hint("merge")
    same = (a.join(b, F.col("left_id") == F.col("right_id")).where(F.col("pa") < F.col("pb"))
            .select(F.col("pa").alias("key_a"), F.col("pb").alias("key_b"), F.lit(1.0).alias("jaccard")))
    similar = similar_sets(sets, None, threshold, LSH_BANDS, LSH_ROWS)
    across = similar.join(a, "left_id").join(b, "right_id").select(
        F.least("pa", "pb").alias("key_a"), F.greatest("pa", "pb").alias("key_b"), "jaccard")
    return same.unionByName(across)


def amenity_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link raw spellings through shared snake keys or trimmed lower-case forms and
    name each component by its spelling found in the most rows."""
    checkpoint_root(spark)
    feed = DataFolder(spark, data_dir).amenities()
    per_row = feed.select(F.array_distinct(text.non_empty(nested.all_elements(feed)))
                          .alias("els"))
    counts = (per_row.select(F.explode("els").alias("node"))
              .groupBy("node").agg(F.count(F.lit(1)).alias("rows")))
    counts = counts.checkpoint()
    nodes = F.col("node")
    edges = (counts.select("node", F.concat(F.lit("s:"), text.snake_key(nodes)).alias("link"))
             .unionByName(counts.select("node", F.concat(F.lit("l:"), F.lower(trim_ws(nodes)))
                                        .alias("link"))))
    labels = connected_components(edges.select(F.concat(F.lit("n:"), "node").alias("a"), F.col("link").alias("b")))
    labels = labels.where(F.col("node").startswith("n:")).select(
        F.expr("substring(node, 3)").alias("node"), F.col("component").alias("label"))
    comp = labels.join(counts, "node")
    summary = (comp.groupBy("label")
               .agg(F.min_by("node", F.struct(-F.col("rows"), F.col("node"))).alias("canonical"),
                    F.count(F.lit(1)).cast("int").alias("component_size")))
    return comp.join(summary, "label").select(F.col("node").alias("amenity"), "canonical",
                                              "component_size")


# Sampling defaults: one percent of properties, fixed seed.
SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 42


def keep_by_hash(key, fraction: float, seed: int, *salt):
    """Independent Bernoulli(``fraction``) choice per key, repeatable for a seed and
    independent of how the data is partitioned."""
    h = F.xxhash64(F.lit(seed), *salt, key)
    u = F.pmod(h, F.lit(1 << 53)) / float(1 << 53)
    return u < F.lit(fraction)


def stratified_property_sample(spark: SparkSession, data_dir: str,
                               fraction: float = SAMPLE_FRACTION,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of properties drawn separately within each country code."""
    d = DataFolder(spark, data_dir)
    rows = d.amenities().select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                                "country")
    rows = join_country_code(rows.where(F.col("property_key").isNotNull()), d.country_codes())
    population = (rows.groupBy("property_key")
                  .agg(F.min("country_code").alias("country_code"),
                       F.count(F.lit(1)).alias("feed_rows")))
    stratum = F.coalesce(F.col("country_code"), F.lit(""))
    return population.where(keep_by_hash(F.col("property_key"), fraction, seed, stratum))
