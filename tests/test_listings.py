"""Listing parsing, validation, current state and history on lines built here.

All listing lines below are made up for the test, including the deliberately
broken ones (blank, truncated, malformed values).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow.functions.listing import day_first_timestamp
from lodgeflow.plans import listings as L
from lodgeflow.schemas import LISTING_LINES_SCHEMA
from lodgeflow.tables.catalog import drop_external_table

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _line(pid, updated, price="100.5", currency='"EUR"', stars="4.5", **extra):
    parts = []
    if pid is not ...:
        parts.append(f'"propertyId": {{"expedia": {pid}}}')
    if updated is not ...:
        parts.append(f'"lastUpdated": {updated}')
    parts.append(f'"starRating": {stars}')
    parts.append(f'"referencePrice": {{"currency": {currency}, "value": {price}}}')
    for k, v in extra.items():
        parts.append(f'"{k}": {v}')
    return "{" + ", ".join(parts) + "}"


LINES = [
    ("a.jsonl", 1, T0, _line('"42"', '"03-02-2024 04:05:06"', price='"120"', currency='"EUR"')),
    ("a.jsonl", 2, T0, ""),
    ("a.jsonl", 3, T0, '{"propertyId": {"expedia": "43"}, "lastUp'),
    ("a.jsonl", 4, T0, _line(..., '"03-02-2024 04:05:06"')),
    ("a.jsonl", 5, T0, _line('"TMP-9"', '"03-02-2024 04:05:06"')),
    ("a.jsonl", 6, T0, _line('" 44"', '"2024-02-03T04:05:06"')),
    ("a.jsonl", 7, T0, _line("45", '"03-02-2024 04:05:06"', price='"2,400.00"')),
    ("a.jsonl", 8, T0, _line("46", '"03-02-2024 04:05:06"', currency='"EURO"')),
    ("a.jsonl", 9, T0, _line("47", '"31-02-2024 04:05:06"')),
    ("a.jsonl", 10, T0, _line("48", "null", price="null", currency="null", stars="null")),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, LISTING_LINES_SCHEMA)


def test_quarantine_reasons(lines):
    reasons = {r["line_no"]: r["reason"] for r in
               L.parsed_lines(lines).select("line_no", L.quarantine_reason(F.col("rec"))
                                            .alias("reason")).collect()}
    assert reasons == {1: None, 2: "unparseable", 3: "unparseable", 4: "missing_id",
                       5: "invalid_id", 6: "bad_date", 7: "bad_price", 8: "bad_currency",
                       9: "bad_date", 10: "bad_date"}


def test_clean_rows_sentinel_and_casts(spark, lines):
    codes = spark.createDataFrame([("Brunei", "BN")], "country string, country_code string")
    rows = L.clean_listing_rows(L.listing_objects(lines), codes).collect()
    assert len(rows) == 8
    first = [r for r in rows if r["listing_source_site"] == 42][0]
    assert first["property_modified_date"] == "2024-02-03 04:05:06"
    assert first["usd_price"] == "120.0" and first["star_rating"] == "4.5"
    assert first["chain_and_brand"]["brand_id"] == "\"brand_id\": ' '"
    missing = [r for r in rows if r["listing_source_site"] == 48][0]
    assert missing["property_modified_date"] == "' '" and missing["usd_price"] == "' '"
    assert missing["star_rating"] == "' '" and missing["currency"] == "' '"
    bad_price = [r for r in rows if r["listing_source_site"] == 45][0]
    assert bad_price["usd_price"] is None
    bad_date = [r for r in rows if r["listing_source_site"] == 47][0]
    assert bad_date["property_modified_date"] is None
    padded = [r for r in rows if r["property_modified_date"] is None
              and r["listing_source_site"] == 44]
    assert padded, "a padded id still casts to an int"


def test_day_first_timestamp(spark):
    df = spark.createDataFrame([("03-02-2024 04:05:06",), ("2024-02-03 04:05:06",),
                                ("29-02-2023 00:00:00",), (None,)], "s string")
    got = [r[0] for r in df.select(day_first_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 2, 3, 4, 5, 6), None, None, None]


def _versions(spark, rows):
    """Listing lines for one property (made up): (line_no, updated, received, price)."""
    data = [("v.jsonl", n, rec, _line('"7"', f'"{upd:%d-%m-%Y %H:%M:%S}"', price=str(p)))
            for n, upd, rec, p in rows]
    return spark.createDataFrame(data, LISTING_LINES_SCHEMA)


def test_latest_version_wins_whatever_the_order(spark):
    d = dt.datetime
    rows = [(1, d(2024, 1, 1), d(2024, 1, 1), 10.0), (2, d(2024, 3, 1), d(2024, 3, 2), 30.0),
            (3, d(2024, 2, 1), d(2024, 6, 1), 20.0), (4, d(2024, 3, 1), d(2024, 3, 1), 31.0)]
    latest = L.latest_versions(L.valid_versions(_versions(spark, rows))).collect()
    assert len(latest) == 1 and latest[0]["price"] == 30.0 and latest[0]["versions"] == 4


def test_upsert_is_idempotent_and_matches_batch(spark, small_dir):
    from lodgeflow.session import fresh_dir
    from lodgeflow.sources.feeds import DataFolder
    feed = DataFolder(spark, small_dir).listings()
    table = "test_listing_current"
    drop_external_table(spark, table)
    root = fresh_dir(spark, table)
    # Odd and even lines: every file arrives in two batches.
    for i in range(2):
        batch = feed.where(F.col("line_no") % 2 == i)
        L.merge_latest(spark, table, root, batch, str(i))
    first = sorted(spark.table(table).collect())
    L.merge_latest(spark, table, root, batch, str(i))
    assert sorted(spark.table(table).collect()) == first
    batch = L.latest_versions(L.valid_versions(feed))
    assert sorted(batch.collect()) == sorted(spark.table(table).select(*batch.columns).collect())


def test_history_matches_a_plain_window(spark, small_dir):
    hist = L.listing_history_scd2(spark, small_dir, table="test_listing_history")
    from lodgeflow.sources.feeds import DataFolder
    v = L._one_version_per_start(L.valid_versions(DataFolder(spark, small_dir).listings()))
    w = Window.partitionBy("property_key").orderBy("valid_from")
    want = v.select("property_key", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
                    "price")
    got = hist.select("property_key", "valid_from", "valid_to", "price")
    assert sorted(got.collect()) == sorted(want.collect())
    assert hist.where("is_current").count() == v.select("property_key").distinct().count()


def test_price_changes_match_a_plain_window(spark, small_dir):
    from lodgeflow.sources.feeds import DataFolder
    got = L.listing_price_changes(spark, small_dir)
    v = L.valid_versions(DataFolder(spark, small_dir).listings()).where("price is not null")
    one = v.groupBy("property_key", "updated_at").agg(
        F.max_by("price", F.struct("received_at", "source_file", "line_no")).alias("price"))
    w = Window.partitionBy("property_key").orderBy("updated_at")
    want = (one.withColumn("prev", F.lag("price").over(w))
            .where("prev is not null and prev <> price")
            .select("property_key", "updated_at", "prev", "price"))
    assert sorted(got.select("property_key", "updated_at", "previous_price", "price").collect()) \
        == sorted(want.collect())


def test_late_arrivals_boundary(spark):
    d = dt.datetime
    rows = [(1, d(2024, 1, 1), d(2024, 1, 31), 1.0), (2, d(2024, 1, 1), d(2024, 1, 31, 0, 0, 1), 1.0)]
    out = L.late_arrivals_of(_versions(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["lines"] == 2 and out[0]["late_lines"] == 1
    assert out[0]["max_delay_hours"] == pytest.approx(720 + 1 / 3600)


def test_listing_line_is_exactly_one_object_and_keeps_number_text(spark):
    from lodgeflow.functions.listing import parse_record
    # Made-up lines with the faults that feeds show.
    lines = ['{"starRating": 4.50, "referencePrice": {"currency": "EUR", "value": 12345678.0}}',
             '{"starRating": 4} junk', '{"starRating": 4}{"starRating": 5}', '[{"starRating": 4}]', "", "7",
             '{"propertyId": 12, "referencePrice": "n/a", "country": "a\\": 5"}', '{"starRating": 4', None,
             '{"country": "x"}] junk', '{"country": "x"}]', '{"a": NaN}', '{"country": "x"},{"_end": "1"}', '{"_end": "1"}']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r["r"] for r in df.select("i", parse_record(F.col("line")).alias("r")).orderBy("i").collect()]
    assert [r is not None for r in got] == [
        True, False, False, False, False, False, True, False, False, False, False, False, False, True]
    assert got[0]["starRating"] == "4.50" and got[0]["referencePrice"]["value"] == "12345678.0"
    assert got[6]["propertyId"]["expedia"] is None and got[6]["country"] == 'a": 5'


def test_listing_lines_are_parsed_once_per_scan(spark, small_dir):
    from lodgeflow.sources.feeds import DataFolder
    plan = L.latest_versions(L.valid_versions(DataFolder(spark, small_dir).listings()))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(ArrayType") + text.count("from_json(array<") <= 1 or text.count("concat([") == 1


def test_prices_have_no_exponent(spark):
    from lodgeflow.functions.listing import decimal_text
    df = spark.createDataFrame([(1e7,), (12345678.5,), (4.5,), (2.0,), (None,)], "x double")
    assert [r[0] for r in df.select(decimal_text(F.col("x"))).collect()] == [
        "10000000.0", "12345678.5", "4.5", "2.0", None]


def test_clean_and_rejected_lines_make_the_feed(spark, small_dir):
    from lodgeflow.sources.feeds import DataFolder
    bad = L.listing_quarantine(spark, small_dir, "test_valid", "test_rejected").count()
    assert bad + spark.table("test_valid").count() == DataFolder(spark, small_dir).listings().count()
