"""Physical plans of the per-record jobs, and the error laws of the sketch-based
reports."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import  listings, reports
from lodgeflow.sources.feeds import DataFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_estimates_within_ten_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    d = DataFolder(spark, folder)
    from lodgeflow.functions import nested
    from lodgeflow.operators.countries import join_country_code
    feed = d.amenities()
    coded = join_country_code(feed.select("country", F.col("propertyId.expedia").alias("pid"),
                                          nested.all_elements(feed).alias("els")),
                              d.country_codes())
    exact_p = {r[0]: r[1] for r in coded.groupBy("country_code")
               .agg(F.count_distinct("pid")).collect()}
    exact_s = {r[0]: r[1] for r in coded.select("country_code", F.explode("els"))
               .groupBy("country_code").agg(F.count_distinct("col")).collect()}
    exact_rows = {r[0]: r[1] for r in coded.groupBy("country_code").count().collect()}
    for r in reports.approx_distinct_by_country(spark, folder).collect():
        assert r["rows"] == exact_rows[r["country_code"]]
        for est, exact in ((r["approx_properties"], exact_p.get(r["country_code"], 0)),
                           (r["approx_spellings"], exact_s.get(r["country_code"], 0))):
            assert (est == 0) if exact == 0 else abs(est - exact) <= 0.1 * exact


def test_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    obs = listings._observations(DataFolder(spark, folder).listings()).where(
        "currency is not null and price is not null")
    prices = defaultdict(list)
    for r in obs.select("currency", "price").collect():
        prices[r[0]].append(r[1])
    for r in listings.listing_price_quantiles(spark, folder).collect():
        xs = prices[r["currency"]]
        assert r["n"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * len(xs)


def test_schema_drift_counts_add_up(spark, small_dir):
    out = listings.listing_schema_drift(spark, small_dir).collect()
    lines = listings.listing_objects(DataFolder(spark, small_dir).listings()).count()
    kinds = ["as_string", "as_number", "as_null", "as_object", "as_other", "missing"]
    assert all(sum(r[k] for k in kinds) == lines for r in out)
    paths = {r["path"] for r in out}
    assert set(listings.EXPECTED_LISTING_PATHS) <= paths
