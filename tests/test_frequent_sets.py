"""Frequent sets against a count of every subset."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lodgeflow.operators.frequent_sets import frequent_sets


def by_counting(rows, smallest):
    counts = Counter(part for items in rows if items for size in range(1, len(items) + 1)
                     for part in combinations(sorted(items), size))
    return {part: n for part, n in counts.items() if n >= smallest}


@pytest.mark.parametrize("smallest", [1, 12, 60, 500])
def test_every_frequent_set_is_found_once_with_its_rows(spark, smallest):
    rng = np.random.default_rng(5)
    names = ["spa", "é", "Z", "pool", "bar", "a b", "\U0001f600", "ｚ", "wifi"]
    rows = [[str(x) for x in rng.permutation(names)[:rng.integers(0, 8)]] for _ in range(120)] + [None, []]
    got = frequent_sets(spark.createDataFrame([(r,) for r in rows], "items array<string>").repartition(5),
                        "items", smallest).collect()
    assert len(got) == len({tuple(r["items"]) for r in got})
    assert {tuple(r["items"]): r["freq"] for r in got} == by_counting(rows, smallest)


def test_more_candidates_than_are_counted_at_once(spark):
    # Item i is missing from row i % 30, so a set misses as many rows as its items have remainders.
    rows = [([f"k{i:02}" for i in range(60) if i % 30 != n],) for n in range(30)]
    got = frequent_sets(spark.createDataFrame(rows, "items array<string>"), "items", 28).collect()
    want = {tuple(f"k{i:02}" for i in s): 30 - len({i % 30 for i in s}) for size in range(1, 5)
            for s in combinations(range(60), size) if len({i % 30 for i in s}) <= 2}
    assert {tuple(r["items"]): r["freq"] for r in got} == want
