"""File sources and sinks really write and read files; the two country-code
forms agree."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lodgeflow.operators.categories import mapping_values
from lodgeflow.operators.countries import (broadcast_if_small, join_country_code,
                                            lookup_country_code)
from lodgeflow.plans.property_amenities import property_amenity_rows
from lodgeflow.schemas import AMENITY_RECORD_SCHEMA, OFFER_UNIT_SCHEMA
from lodgeflow.sources import files
from lodgeflow.sources.feeds import DataFolder


def test_jsonl_round_trip_gives_the_same_rows(spark, small_dir, tmp_path):
    d = DataFolder(spark, small_dir)
    feed = d.amenities().select(*AMENITY_RECORD_SCHEMA.fieldNames())
    path = str(tmp_path / "feed_jsonl")
    feed.write.json(path)
    back = files.scan_jsonl(spark, path, AMENITY_RECORD_SCHEMA)
    a = property_amenity_rows(feed, d.mapping(), d.legacy_country_codes())
    b = property_amenity_rows(back, d.mapping(), d.legacy_country_codes())
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_multiline_json_object_and_array(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps({"Name": "a", "Roll": [1, 2]}, indent=2))
    (tmp_path / "many.json").write_text(json.dumps([{"Name": "b", "Roll": [3]},
                                                    {"Name": "c", "Roll": []}], indent=2))
    one = files.scan_json_multiline(spark, str(tmp_path / "one.json"), "Name string, Roll array<bigint>")
    many = files.scan_json_multiline(spark, str(tmp_path / "many.json"),
                                     "Name string, Roll array<bigint>")
    assert [tuple(r) for r in one.collect()] == [("a", [1, 2])]
    assert sorted(tuple(r) for r in many.collect()) == [("b", [3]), ("c", [])]


def test_mapping_object_file(spark, tmp_path):
    # A small mapping object made up for the test.
    obj = {"tv": "Entertainment", "oven": ["Kitchen", "Appliances"], "garden": []}
    (tmp_path / "mapping.json").write_text(json.dumps(obj, indent=2))
    rows = mapping_values(files.scan_category_mapping_json(spark, str(tmp_path / "mapping.json")))
    got = {r["amenity"]: r["categories"] for r in rows.collect()}
    assert got == {"tv": ["Entertainment"], "oven": ["Kitchen", "Appliances"], "garden": []}


def test_xml_files_one_row_per_unit(spark, tmp_path):
    # Units made up for the test: many, one and no amenity children.
    xml = ("<units><unit id=\"1\"><amenities><amenity>A</amenity><amenity>B</amenity>"
           "</amenities></unit><unit id=\"2\"><amenities><amenity>C</amenity></amenities></unit>"
           "<unit id=\"3\"/></units>")
    (tmp_path / "offers.xml").write_text(xml)
    schema = OFFER_UNIT_SCHEMA
    units = files.scan_xml(spark, str(tmp_path / "offers.xml"), "unit", schema)
    got = {r["_id"]: r["n"] for r in units.select(
        "_id", F.coalesce(F.size("amenities.amenity"), F.lit(0)).alias("n")).collect()}
    assert got == {"1": 2, "2": 1, "3": 0}


def test_staging_sink_refuses_an_existing_folder(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "stage")
    files.sink_parquet(df, path)
    try:
        files.sink_parquet(df, path)
        raise AssertionError("second write to the same staging folder must fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)
    files.sink_parquet_append(df.withColumn("extra", F.lit(1)), path)
    back = files.scan_parquet(spark, path)
    assert back.count() == 6 and "extra" in back.columns


def test_country_code_join_and_map_forms_agree(spark, small_dir):
    d = DataFolder(spark, small_dir)
    feed = d.amenities().select("source_file", "country")
    joined = join_country_code(feed, d.country_codes())
    want = sorted(map(repr, joined.collect()))
    assert len(want) == feed.count()
    for limits in ({}, {"max_entries": 1}):
        mapped = lookup_country_code(feed, d.country_codes(), **limits)
        assert sorted(map(repr, mapped.collect())) == want


def test_only_frames_small_in_rows_and_bytes_are_broadcast(spark):
    df = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))

    def hinted(**limits):
        return "broadcast" in broadcast_if_small(df, **limits)._jdf.queryExecution().analyzed().toString()

    assert hinted()
    assert not hinted(max_rows=99) and not hinted(max_bytes=50_000)
