"""The per-file audit against Python's own JSON and XML parsers."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import duckdb
import pytest

from lodgeflow.plans import reports


def _one_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def _well_formed(unit: str) -> bool:
    try:
        ET.fromstring(unit)
        return True
    except ET.ParseError:
        return False


def _bad_id(raw) -> bool:
    return raw is None or re.fullmatch(r"[0-9]+", raw.strip()) is None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_audit_matches_python_parsers(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    want = {}
    specs = {
        "amenities": ("lodging_amenities", "propertyId.expedia", _bad_id),
        "listings": ("listing_lines", "line", lambda v: not _one_object(v)),
        "offers": ("offer_units", "unit_xml", lambda v: not _well_formed(v)),
    }
    for feed, (table, col, bad) in specs.items():
        rows = con.execute(f"SELECT source_file, received_at, {col} AS v, "
                           f"md5(CAST(t AS VARCHAR)) AS h "
                           f"FROM read_parquet('{path}/{table}.parquet') t").fetchall()
        agg = defaultdict(lambda: [0, set(), 0, None, None])
        for f, ts, v, h in rows:
            a = agg[f]
            a[0] += 1
            a[1].add(h)
            a[2] += bad(v)
            a[3] = ts if a[3] is None or ts < a[3] else a[3]
            a[4] = ts if a[4] is None or ts > a[4] else a[4]
        for f, a in agg.items():
            want[(feed, f)] = (a[0], a[0] - len(a[1]), a[2], a[3], a[4])
    got = {(r["feed"], r["source_file"]): (r["rows"], r["repeated_rows"], r["bad_rows"],
                                           r["first_received_at"], r["last_received_at"])
           for r in reports.feed_file_audit(spark, path).collect()}
    assert got == want
