"""Similarity jobs against brute force, and the laws of the sample and models."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from lodgeflow.plans import similarity
from lodgeflow.schemas import AMENITY_FEED_SCHEMA, LISTING_LINES_SCHEMA, PROPERTY_GROUPS
from lodgeflow.sources.feeds import DataFolder


def _feed_of(spark, sets):
    """An amenity feed with one record per property."""
    return spark.createDataFrame(
        [{"propertyId": {"expedia": str(key)}, "propertyAmenities": {PROPERTY_GROUPS[0]: keys},
          "received_at": dt.datetime(2024, 1, 1), "source_file": "a"} for key, keys in sets.items()], AMENITY_FEED_SCHEMA)


def _made_up_sets():
    """Sets of 20 names: properties 1 to 40, and 101 to 140 with one more name each; 201 equals 1."""
    draw = random.Random(5)
    sets = {k: draw.sample([f"name {i}" for i in range(90)], 20) for k in range(1, 41)}
    return sets | {k + 100: [*keys, "extra"] for k, keys in sets.items()} | {201: sets[1]}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_search_never_broadcasts_key_sets(spark, tmp_path):
    _feed_of(spark, _made_up_sets()).write.parquet(f"{tmp_path}/lodging_amenities.parquet")
    found = similarity.duplicate_property_candidates(spark, str(tmp_path))
    assert "BroadcastExchange" not in _plan(found)
    got = {(r["key_a"], r["key_b"]): r["jaccard"] for r in found.collect()}
    want = {(k, k + 100): 20 / 21 for k in range(1, 41)} | {(1, 201): 1.0, (101, 201): 20 / 21}
    assert got == pytest.approx(want)


def test_name_clusters_match_union_find(spark, small_dir):
    from lodgeflow.functions import nested, text
    from lodgeflow.functions.ids import trim_ws
    feed = DataFolder(spark, small_dir).amenities()
    per_row = feed.select(F.array_distinct(text.non_empty(nested.all_elements(feed))).alias("e"))
    counts = Counter()
    for r in per_row.collect():
        counts.update(r["e"])
    forms = spark.createDataFrame([(s,) for s in counts], "s string").select(
        "s", text.snake_key(F.col("s")).alias("k"), F.lower(trim_ws(F.col("s"))).alias("l"))
    parent = {s: s for s in counts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_form = defaultdict(list)
    for r in forms.collect():
        by_form[("k", r["k"])].append(r["s"])
        by_form[("l", r["l"])].append(r["s"])
    for members in by_form.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = defaultdict(list)
    for s in counts:
        comps[find(s)].append(s)
    want = {}
    for members in comps.values():
        canon = min(members, key=lambda s: (-counts[s], s))
        for m in members:
            want[m] = (canon, len(members))
    got = {r["amenity"]: (r["canonical"], r["component_size"])
           for r in similarity.amenity_name_clusters(spark, small_dir).collect()}
    assert got == want


def test_sample_is_repeatable_and_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = similarity.stratified_property_sample(spark, folder)
    b = similarity.stratified_property_sample(spark, folder)
    assert sorted(a.collect()) == sorted(b.collect())
    from lodgeflow.functions.ids import property_key
    from lodgeflow.operators.countries import join_country_code
    d = DataFolder(spark, folder)
    rows = d.amenities().select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                                "country").where("property_key is not null")
    pop = (join_country_code(rows, d.country_codes()).groupBy("property_key")
           .agg(F.min("country_code").alias("cc")).groupBy("cc").count().collect())
    chosen = Counter(r["country_code"] for r in a.collect())
    for r in pop:
        n = r["count"]
        assert abs(chosen.get(r["cc"], 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
