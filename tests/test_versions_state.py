"""Versioned loads, staging, incremental loads, per-property state and offers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import offers, property_state, versions
from lodgeflow.plans.property_amenities import PROPERTY_COLUMNS
from lodgeflow.schemas import OFFER_UNITS_SCHEMA
from lodgeflow.session import fresh_dir
from lodgeflow.sources.feeds import DataFolder

PROPERTY_ROW = ("property_id string, themes string, amenities array<string>, amenities_count int, "
                "categories array<string>, country_code string")


def _rows(df, cols):
    return sorted(tuple(json.dumps(r[c], default=str) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def quarterly(spark, small_dir):
    table = "test_property_versions"
    versions.load_quarterly(spark, small_dir, table)
    return table


def test_as_of_reads_each_version(spark, small_dir, quarterly):
    d = DataFolder(spark, small_dir)
    from lodgeflow.plans.property_amenities import property_amenity_rows
    rows = property_amenity_rows(d.amenities().withColumn("_q", F.quarter("received_at")),
                                 d.mapping(), d.legacy_country_codes(), keep=["_q"])
    for v, (lo, hi) in {1: (1, 1), 2: (1, 2), 3: (3, 3), 4: (3, 4)}.items():
        got = versions.read_as_of(spark, quarterly, v)
        want = rows.where(F.col("_q").between(lo, hi))
        assert _rows(got, PROPERTY_COLUMNS) == _rows(want, PROPERTY_COLUMNS)
    with pytest.raises(ValueError):
        versions.read_as_of(spark, quarterly, 5)


def test_history_counts(spark, small_dir, quarterly):
    hist = {r["load_id"]: r for r in versions.table_history(spark, quarterly).collect()}
    feed = DataFolder(spark, small_dir).amenities()
    per_q = {r[0]: r[1] for r in feed.groupBy(F.quarter("received_at")).count().collect()}
    written = [per_q.get(q, 0) for q in (1, 2, 3, 4)]
    assert [hist[i]["rows_written"] for i in (1, 2, 3, 4)] == written
    assert [hist[i]["rows_visible"] for i in (1, 2, 3, 4)] == [
        written[0], written[0] + written[1], written[2], written[2] + written[3]]
    assert [hist[i]["operation"] for i in (1, 2, 3, 4)] == [
        "append", "append", "overwrite", "append"]


def test_load_ids_must_increase(spark, quarterly):
    with pytest.raises(ValueError):
        versions.write_load(spark, quarterly, spark.table(quarterly).limit(0).drop("load_id"),
                            2, "append")


def test_staging_round_trip(spark, small_dir):
    out = versions.amenity_feed_staging(spark, small_dir)
    feed = DataFolder(spark, small_dir).amenities()
    assert out.count() == feed.count()
    early = out.where(F.col("received_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    assert early.where(F.col("themes_text").isNotNull()).count() == 0
    assert out.where(F.col("themes_text").isNull()).count() == early.count()


def test_incremental_load_equals_full_load(spark, small_dir):
    out = versions.property_amenities_incremental(spark, small_dir, table="test_incremental")
    d = DataFolder(spark, small_dir)
    from lodgeflow.plans.property_amenities import property_amenity_rows
    want = property_amenity_rows(d.amenities(), d.mapping(), d.legacy_country_codes(),
                                 keep=["source_file"])
    cols = versions.INCREMENTAL_COLUMNS
    assert _rows(out, cols) == _rows(want, cols)


def _stop(*args):
    raise RuntimeError("stopped between the rows and their record")


def test_interrupted_incremental_load_shows_nothing_and_can_run_again(spark, small_dir, monkeypatch):
    d = DataFolder(spark, small_dir)
    table = "test_interrupted_files"
    versions.create_incremental_table(spark, table, fresh_dir(spark, table))
    load = (spark, table, d.amenities(), d.mapping(), d.legacy_country_codes())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "append_table", _stop)
        versions.load_new_files(*load)
    assert not spark.table(table).isEmpty() and versions.loaded_rows(spark, table).isEmpty()
    for _ in range(2):
        versions.load_new_files(*load)
        assert versions.loaded_rows(spark, table).count() == d.amenities().count()


def test_interrupted_versioned_load_can_be_written_again(spark, monkeypatch):
    table = "test_interrupted_versions"
    versions.create_versioned_table(spark, table, fresh_dir(spark, table))
    rows = spark.createDataFrame([("1", "", ["pool"], 1, ["Other"], "FR")], PROPERTY_ROW).select(
        *PROPERTY_COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "append_table", _stop)
        versions.write_load(spark, table, rows, 1, "append")
    versions.write_load(spark, table, rows, 1, "append")
    assert versions.read_as_of(spark, table, 1).count() == 1
    assert [r["rows_written"] for r in versions.table_history(spark, table).collect()] == [1]


def test_snapshot_is_idempotent_and_latest(spark, small_dir):
    out = property_state.property_amenities_latest(spark, small_dir, table="test_snapshot")
    feed = DataFolder(spark, small_dir).amenities()
    from lodgeflow.functions.ids import property_key
    keyed = feed.select(property_key(F.col("propertyId.expedia")).alias("k")).where("k is not null")
    assert out.count() == keyed.distinct().count()
    assert out.agg(F.sum("versions")).collect()[0][0] == keyed.count()


def test_feed_quarantine_splits_every_row(spark, small_dir):
    out = property_state.amenity_feed_quarantine(spark, small_dir, clean="test_clean_feed",
                                                 quarantine="test_rejected_feed")
    feed = DataFolder(spark, small_dir).amenities()
    reasons = {r[0] for r in out.select("reason").distinct().collect()}
    assert reasons <= {"missing_id", "invalid_id", "missing_country", "unknown_country"}
    assert out.count() < feed.count()


def test_profile_covers_both_feeds(spark, small_dir):
    prof = property_state.property_profile(spark, small_dir)
    assert prof.count() == prof.select("property_key").distinct().count()
    assert prof.where(~F.col("has_amenities") & ~F.col("has_listing")).count() == 0


UNITS = [
    '<unit id="1"><title><text language="en">A &amp; B</text></title><description>'
    '<text language="en"> One </text><text language="fr"><![CDATA[x & y]]></text></description>'
    '<amenities><amenity> Crib &amp; beds </amenity><amenity>Minibar</amenity>'
    '<amenity>Minibar</amenity></amenities></unit>',
    '<unit id="2"><title><text language="en">T</text></title>'
    '<amenities><amenity>Hair dryer</amenity></amenities></unit>',
    '<unit id="U-3"><title><text language="en">T</text></title><amenities/></unit>',
    '<unit id="4">\n  <title><text language="en">T</text></title>\n</unit>',
    '<unit id="5"><title><text language="en">cut',
]


def test_offer_units(spark, tmp_path):
    # The units are made up for the test; the last one is deliberately truncated.
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("u.xml", t, u) for u in UNITS], OFFER_UNITS_SCHEMA)
    folder = tmp_path / "offers"
    folder.mkdir()
    df.write.parquet(str(folder / "offer_units.parquet"))
    counts = {r["unit_id"]: r for r in offers.offer_amenity_counts(spark, str(folder)).collect()}
    assert counts[1]["amenities"] == ["Crib & beds", "Minibar", "Minibar"]
    assert counts[2]["amenities_count"] == 1
    assert counts[None]["amenities_count"] == 0
    assert counts[4]["amenities"] == [] and len(counts) == 4
    text = {r["unit_id"]: r for r in offers.offer_localized_text(spark, str(folder)).collect()}
    assert text[1]["title"] == "A & B"
    assert text[1]["description_texts"] == ["One", "x & y"]
    assert text[1]["description_languages"] == ["en", "fr"]
    assert text[2]["description_texts"] == []
    cov = {r["language"]: r for r in offers.offer_language_coverage(spark, str(folder)).collect()}
    assert cov["en"]["units"] == 1 and cov["fr"]["texts"] == 1
    assert cov["none"]["units"] == 2
