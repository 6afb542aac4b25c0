"""As-of joins against brute force on small made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from lodgeflow.operators.as_of import with_latest_known, with_quote_as_of


def test_each_row_gets_the_greatest_version_that_had_arrived(spark):
    rng = np.random.default_rng(4)
    # Made-up rows; key 0 holds most of them, and many times are equal.
    def key():
        return int(rng.choice([0, 0, 0, 1, 2]))
    versions = [(key(), int(rng.integers(60)), int(rng.integers(20)), i) for i in range(400)]
    rows = [(key(), int(rng.integers(-5, 60)), f"row {i}") for i in range(300)] + [(9, 1, "no version")]
    got = with_latest_known(spark.createDataFrame(rows, "key long, time long, name string"),
                            spark.createDataFrame(versions, "key long, time long, updated long, id long"),
                            "key", "time", ["updated", "id"], ["updated", "id"]).collect()
    assert len(got) == len(rows)
    for r in got:
        known = [(u, i) for k, t, u, i in versions if k == r["key"] and t <= r["time"]]
        assert (r["updated"], r["id"]) == (max(known) if known else (None, None))


def test_a_later_version_changes_no_earlier_row(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 7, "b")], "key long, time long, name string")
    versions = [(1, 5, 10), (1, 6, 8)]
    for later in ([], [(1, 8, 99)]):
        df = spark.createDataFrame(versions + later, "key long, time long, updated long")
        got = with_latest_known(rows, df, "key", "time", ["updated"], ["updated"]).collect()
        assert {r["name"]: r["updated"] for r in got} == {"a": 10, "b": 10}


def test_quotes_hold_until_the_next_one(spark):
    first = dt.date(2024, 2, 27)
    quotes = spark.createDataFrame([("EUR", first, 1.1), ("EUR", dt.date(2024, 3, 1), 1.2), ("SEK", dt.date(2024, 3, 4), 0.1)],
                                   "currency string, quoted_on date, rate double")
    days = [first + dt.timedelta(i) for i in range(-2, 9)]
    rows = spark.createDataFrame([(c, d) for c in ("EUR", "SEK", "XXX", None) for d in days], "currency string, day date")
    got = {(r["currency"], r["day"]): r for r in with_quote_as_of(rows, quotes, "currency", F.col("day"), ["rate"]).collect()}
    assert len(got) == 4 * len(days)
    for day in days:
        want = None if day < first else 1.1 if day < dt.date(2024, 3, 1) else 1.2
        assert got["EUR", day]["rate"] == want
        assert got["SEK", day]["rate"] == (0.1 if day >= dt.date(2024, 3, 4) else None)
        assert got["XXX", day]["rate"] is None and got[None, day]["quote_day"] is None
    assert got["EUR", days[-1]]["quote_day"] == dt.date(2024, 3, 1)
