"""Offer parsing against Python's XML parser, table replacement, and as-of reads that
later loads cannot change."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import offers, versions
from lodgeflow.plans.property_amenities import property_amenity_rows
from lodgeflow.session import fresh_dir
from lodgeflow.sources.feeds import DataFolder
from lodgeflow.tables import catalog
from lodgeflow.tables.catalog import append_table, read_table, recreate_table, replace_table


def _expected_units(folder):
    rows = duckdb.connect().execute(
        f"SELECT unit_xml FROM read_parquet('{folder}/offer_units.parquet')").fetchall()
    out = []
    for (xml,) in rows:
        try:
            u = ET.fromstring(xml)
        except ET.ParseError:
            continue
        raw = (u.get("id") or "").strip()
        uid = int(raw) if re.fullmatch(r"[0-9]+", raw) and int(raw) < 2 ** 63 else None
        am = u.find("amenities")
        names = [(a.text or "").strip() for a in am.findall("amenity")] if am is not None else []
        title = u.find("title")
        first = title.find("text") if title is not None else None
        desc = u.find("description")
        texts = desc.findall("text") if desc is not None else []
        out.append((uid, names, None if first is None else (first.text or "").strip(),
                    [(t.text or "").strip() for t in texts], [t.get("language") for t in texts]))
    return out


def test_offer_parsing_matches_python_xml(spark, small_dir):
    want = sorted(_expected_units(small_dir), key=repr)
    counts = offers.offer_amenity_counts(spark, small_dir).collect()
    texts = offers.offer_localized_text(spark, small_dir).collect()
    assert len(counts) == len(texts) == len(want)
    got_counts = sorted(((r["unit_id"], list(r["amenities"])) for r in counts), key=repr)
    assert got_counts == sorted(((w[0], w[1]) for w in want), key=repr)
    assert all(r["amenities_count"] == len(r["amenities"]) for r in counts)
    got_texts = sorted(((r["unit_id"], r["title"], list(r["description_texts"]),
                         list(r["description_languages"])) for r in texts), key=repr)
    assert got_texts == sorted(((w[0], w[2], w[3], w[4]) for w in want), key=repr)


def test_replaced_table_keeps_partitioning(spark):
    table = "test_overwrite_table"
    recreate_table(spark, table, "n bigint, country_code string", fresh_dir(spark, table),
                   ["country_code"])
    rows = spark.range(6).select(F.col("id").alias("n"),
                                 F.when(F.col("id") % 2 == 0, "FR").otherwise("NA")
                                 .alias("country_code"))
    append_table(spark, rows, table, ["country_code"])
    replace_table(spark, rows.where("n >= 4"), table, ["country_code"])
    back = read_table(spark, table)
    assert spark.catalog.getTable(table).tableType == "EXTERNAL"
    assert sorted(r["n"] for r in back.collect()) == [4, 5]
    assert sorted(r[0] for r in back.select("country_code").distinct().collect()) == ["FR", "NA"]
    plan = back.where("country_code = 'NA'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_failed_replacement_leaves_the_old_rows(spark, monkeypatch):
    table = "test_failed_replacement"
    recreate_table(spark, table, "n bigint, part int", fresh_dir(spark, table), ["part"])
    append_table(spark, spark.range(4).selectExpr("id AS n", "CAST(id % 2 AS int) AS part"), table, ["part"])
    broken = read_table(spark, table).selectExpr("IF(n = 3, raise_error('made-up fault'), n) AS n", "part")
    with pytest.raises(Exception, match="made-up fault"):
        replace_table(spark, broken, table, ["part"])
    assert sorted(r["n"] for r in read_table(spark, table).collect()) == [0, 1, 2, 3]

    rename = catalog._rename
    def stop_at_second(session, name, new_name):
        if name.endswith("_replacement"):
            raise RuntimeError("stopped between the renames")
        rename(session, name, new_name)
    doubled = read_table(spark, table).selectExpr("n * 2 AS n", "7 AS part")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(catalog, "_rename", stop_at_second)
        replace_table(spark, doubled, table, ["part"])
    assert sorted(r["n"] for r in read_table(spark, table).collect()) == [0, 1, 2, 3]
    replace_table(spark, read_table(spark, table).selectExpr("n * 2 AS n", "7 AS part"), table, ["part"])
    assert sorted(r["n"] for r in read_table(spark, table).collect()) == [0, 2, 4, 6]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["part=7"]


def test_later_loads_never_change_an_earlier_version(spark, small_dir):
    d = DataFolder(spark, small_dir)
    rows = property_amenity_rows(d.amenities().withColumn("_q", F.quarter("received_at")),
                                 d.mapping(), d.legacy_country_codes(), keep=["_q"])
    table = "test_as_of_stability"
    versions.create_versioned_table(spark, table, fresh_dir(spark, table))
    for load_id, op in versions.QUARTERLY_PLAN[:2]:
        versions.write_load(spark, table, rows.where(F.col("_q") == load_id).drop("_q"),
                            load_id, op)
    before = sorted(map(repr, versions.read_as_of(spark, table, 2).collect()))
    for load_id, op in versions.QUARTERLY_PLAN[2:]:
        versions.write_load(spark, table, rows.where(F.col("_q") == load_id).drop("_q"),
                            load_id, op)
    after = sorted(map(repr, versions.read_as_of(spark, table, 2).collect()))
    assert before == after


_WS = "[ \\t\\n\\x0b\\f\\r]"


def _snake(x: str) -> str:
    x = x.strip(" ")
    x = re.sub(_WS + r"*\([^)]*\)", "", x)
    return re.sub(r"[ /_-]+", "_", x).lower()


def test_offer_categories_match_python(spark, small_dir):
    import json
    con = duckdb.connect()
    last = {}
    for k, v in con.execute(f"SELECT amenity, categories_json FROM "
                            f"read_parquet('{small_dir}/amenity_categories.parquet')").fetchall():
        val = json.loads(v)
        val = [val] if isinstance(val, str) else val
        if val:
            last[k] = val[-1]
    want = []
    for uid, names, *_ in _expected_units(small_dir):
        keys = [_snake(n) for n in names]
        cats = []
        for k in keys:
            c = last.get(k, "Other")
            if c not in cats:
                cats.append(c)
        want.append((uid, keys, cats))
    got = [(r["unit_id"], list(r["keys"]), list(r["categories"]))
           for r in offers.offer_amenity_categories(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_language_coverage_matches_python(spark, small_dir):
    units = {}
    for uid, _, _, texts, langs in _expected_units(small_dir):
        if uid is not None:
            units[uid] = (texts, langs)
    want = {}
    for uid, (texts, langs) in units.items():
        for t, lang in zip(texts, langs):
            w = want.setdefault(lang, [set(), 0, 0])
            w[0].add(uid)
            w[1] += 1
            w[2] += len(t)
    expected = {k: (len(v[0]), v[1], v[2] / v[1]) for k, v in want.items()}
    expected["none"] = (sum(1 for t, _ in units.values() if not t), 0, None)
    got = {r["language"]: (r["units"], r["texts"], r["avg_chars"]) for r in
           offers.offer_language_coverage(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (u, n, avg) in expected.items():
        assert got[k][:2] == (u, n)
        assert (got[k][2] is None) if avg is None else abs(got[k][2] - avg) < 1e-9


def test_units_with_anything_beside_the_root_are_malformed(spark):
    from pyspark.sql import functions as F

    from lodgeflow.functions import offers as ofx
    texts = ['<unit id="-3"><amenities/></unit>', '<unit id="1"/>', '<unit id="1"></unit> junk',
             '<unit id="1"></unit><unit id="2"></unit>', '<unit id="5"><title><text><![CDATA[</unit>]]></text></title></unit>\n',
             '<unit id="1"><title>', '<a/><unit id="1"></unit>', 'junk <unit id="1"/>', '<![CDATA[x]]><unit id="1"/>',
             '<?xml version="1.0"?>\n<!-- made up --> <unit id="8"></unit>']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    u = ofx.parse_unit(F.col("x"))
    got = df.select("i", F.coalesce(ofx.is_well_formed(u), F.lit(False)), ofx.unit_id(u)).orderBy("i").collect()
    assert [r[1] for r in got] == [True, True, False, False, True, False, False, False, False, True]
    assert [r[2] for r in got][:2] == [-3, 1] and got[4][2] == 5
