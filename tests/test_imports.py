"""Imports from files: every line, member and element is read or reported."""

import json

import pytest

from lodgeflow.plans import imports


def test_amenity_lines_are_read_or_reported(spark, tmp_path):
    # Made-up lines; the second file holds what feeds get wrong.
    good = [{"propertyId": {"expedia": " 007"}, "country": "Chile", "popularAmenities": ["POOL", None],
             "propertyAmenities": {"POOL/SPA": ["a, b", "é", "é", ""], "BEACH": [], "SKI": None}, "roomAmenities": None,
             "source_file": "f1", "received_at": "2024-05-06T07:08:09.123456"},
            {"propertyId": None, "roomAmenities": {"MORE": [None, "x"]}, "source_file": "f1"}, {}]
    bad = ['{"country": "Chile"', "", "[]", '{"country": "x"} junk', '{"country": "x"}{"country": "y"}',
           '{"popularAmenities": "POOL"}', "7"]
    (tmp_path / "a.json").write_text("\n".join(map(json.dumps, good)) + "\n", encoding="utf-8")
    (tmp_path / "b.json").write_text("\n".join([*bad, json.dumps(good[0])]) + "\n", encoding="utf-8")
    rows = imports.import_amenity_feed(spark, str(tmp_path), "test_unreadable_lines").collect()
    reported = spark.table("test_unreadable_lines").collect()
    assert sorted(r["line"] for r in reported) == sorted(bad)
    assert all(r["file_path"].endswith("b.json") for r in reported)
    assert len(rows) == 4 and len(rows) + len(reported) == len(good) + len(bad) + 1
    first = next(r for r in rows if r["property_id"] == " 007")
    assert first["themes"] == ["POOL", None] and first["room_groups"] is None
    assert first["received_at"].microsecond == 123456
    assert len(first["property_groups"]) == 33 and first["property_groups"][3] == []
    assert first["property_groups"][25] == ["a, b", "é", "é", ""] and first["property_groups"][28] is None
    second = next(r for r in rows if r["room_groups"])
    assert second["room_groups"] == [None, None, None, None, [None, "x"], None] and second["property_groups"] is None


def test_mapping_document_is_read_whole_or_refused(spark, tmp_path):
    # A made-up mapping with names that differ in case, and documents that are broken.
    document = '{\n "Free WiFi": "Internet",\n "free wifi": ["A",\n "A"], "_x, y_": []\n}'
    (tmp_path / "good.json").write_text(document, encoding="utf-8")
    got = imports.import_category_mapping(spark, str(tmp_path / "good.json")).collect()
    assert {r["amenity"]: r["categories"] for r in got} == {"Free WiFi": ["Internet"], "free wifi": ["A", "A"], "_x, y_": []}
    for name, text in {"cut": document[:-1], "list": "[]", "extra": document + "{}", "number": '{"a": 1}', "empty": ""}.items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
        with pytest.raises(Exception):
            imports.import_category_mapping(spark, str(tmp_path / f"{name}.json")).collect()
    with pytest.raises(Exception):
        imports.import_category_mapping(spark, str(tmp_path / "missing.json")).collect()


def test_a_broken_unit_costs_no_neighbour(spark, tmp_path):
    # Made-up offers: cut units between, before and after good ones.
    good = ['<unit id="U-17"><title><text language="en"> A &amp; B </text></title><description><text>x</text>'
            '<text language="de"><![CDATA[<b>y</b>]]></text></description><amenities><amenity>Pool</amenity>'
            '<amenity>Pool</amenity><amenity/></amenities></unit>', '<unit id="2"/>',
            '<unit id="3">\n  <title><text language="en"/></title>\n  <amenities/>\n</unit>']
    cut = ['<unit id="4"><title><text>lost', '<unit id="5', '<unit id="6"></title></unit>']
    (tmp_path / "a.xml").write_text('<?xml version="1.0"?>\n<units>\n' + "\n".join(
        [cut[0], good[0], cut[1], good[1], cut[2], good[2]]) + "\n</units>\n", encoding="utf-8")
    (tmp_path / "b.xml").write_text(f"<units>{good[1]}<!-- end --></units>", encoding="utf-8")
    rows = imports.import_offers(spark, str(tmp_path), "test_malformed_units").collect()
    reported = spark.table("test_malformed_units").collect()
    assert sorted(r["unit_id"] for r in rows) == ["2", "2", "3", "U-17"]
    assert sorted(r["xml"].strip() for r in reported) == sorted(cut)
    assert all(r["file_path"].endswith("a.xml") for r in reported)
    first = next(r for r in rows if r["unit_id"] == "U-17")
    assert first["title"] == "A & B" and first["amenities"] == ["Pool", "Pool", ""]
    assert [tuple(d) for d in first["descriptions"]] == [(None, "x"), ("de", "<b>y</b>")]
    third = next(r for r in rows if r["unit_id"] == "3")
    assert (third["title"], third["descriptions"], third["amenities"]) == ("", [], [])
    assert next(r for r in rows if r["unit_id"] == "2")["title"] is None
