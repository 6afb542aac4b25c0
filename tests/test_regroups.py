"""Per-property regroups and the change log against direct computations."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow.functions import nested, text
from lodgeflow.functions.ids import property_key
from lodgeflow.plans import property_state
from lodgeflow.sources.feeds import DataFolder


def test_change_log_matches_a_plain_window(spark, small_dir):
    feed = DataFolder(spark, small_dir).amenities()
    keys = F.array_sort(F.array_distinct(text.non_empty(text.snake_keys(
        nested.all_elements(feed)))))
    recs = (feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                        "received_at", "source_file", keys.alias("keys"))
            .where("property_key is not null").distinct()
            .withColumn("t", F.array_join("keys", ",")))
    w = Window.partitionBy("property_key").orderBy("received_at", "source_file", "t")
    want = (recs.withColumn("prev", F.lag("keys").over(w))
            .where("prev is not null and prev <> keys")
            .select("property_key", "received_at", "source_file",
                    F.array_sort(F.array_except("keys", "prev")).alias("added"),
                    F.array_sort(F.array_except("prev", "keys")).alias("removed")))
    got = property_state.property_change_log(spark, small_dir)
    assert sorted(got.collect()) == sorted(want.collect())
