"""Near words, forms and roots against brute force."""

from collections import Counter

import numpy as np
import pytest

from lodgeflow.llm import spelling


def is_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (a[start + 1:] == b[start + 1:] or a[start + 1:] == b[start:] or a[start:] == b[start + 1:])


def edited(word, rng, letters):
    at, kind = rng.integers(0, len(word) + 1), rng.integers(3)
    return word[:at] + (rng.choice(letters) if kind < 2 else "") + word[at + (kind > 0):]


@pytest.fixture(scope="module")
def made_up_words():
    # Made-up words of few letters, so that many are near and grams repeat, and edits of them.
    rng, letters = np.random.default_rng(1), list("abé")
    base = ["".join(rng.choice(letters, rng.integers(7, 12))) for _ in range(150)]
    words = base * 12
    for _ in range(3):
        words += [edited(word, rng, letters) for word in base] * 2
    words += ["chainab"] * 2 + ["chainaba"] * 25 + ["chainabaé"] * 300
    return words + [word for word in base[:5] for _ in range(200)] + ["short", "short", "onlyonce"]


def test_groups_match_brute_force(spark, made_up_words):
    table = spark.createDataFrame([(word, 1) for word in made_up_words] + [(None, 1), (None, 2)], "word string, n long")
    got = {r["word"]: r for r in spelling.spelling_groups(table).collect()}
    counts = {w: n for w, n in Counter(made_up_words).items() if len(w) >= 7 and n >= 2}
    assert set(got) == set(counts)
    form = {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if is_near(word, o))
        form[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"]) == (n, len(near), form[word])
        assert got[word]["form_n"] == (counts[form[word]] if form[word] else None)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert got[word]["root"] == root
    assert any(form[w] and form[form[w]] for w in counts)  # some chains have two steps


def test_pivots_are_the_cheapest_places_apart():
    rng = np.random.default_rng(2)
    for _ in range(300):
        places = sorted(rng.choice(12, rng.integers(3, 9), replace=False).tolist())
        costs = rng.integers(1, 9, len(places)).tolist()
        cost = dict(zip(places, costs))
        a, b = spelling.pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y >= x + 2)


def test_words_of_texts(spark):
    rows = [(1, "The CAFÉ's Über-naïve\nx2y"), (2, None), (None, "KK")]
    got = spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, w) for w in ("the", "cafÉ", "s", "Über", "naïve", "x", "y")] + [(None, "k")]


def test_short_words_are_refused_and_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_groups(none).isEmpty()
    with pytest.raises(ValueError):
        spelling.near_words(none, 3)
