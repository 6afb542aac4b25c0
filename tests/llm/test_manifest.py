"""The Merkle manifest against plain Python."""

import hashlib

import pytest

from lodgeflow.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The last hash, and the hashes beside the way of each node."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            paths[i] += [n for k, n in enumerate(nodes[run:run + 3], run) if k != place]
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: sources of many sizes, one of several blocks, and odd rows.
    sizes = {"a": 1, "b": 2, "c": 3, "d": 4, "é": 28, "big": 400, None: 10}
    made = [(1000 * k + i, f"text {i}\nof {source}\n" if i % 3 else "one line", "en" if i % 2 else None, source, i)
            for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    return made + [(None, None, None, "a", None), (None, "no id", None, "a", 2), (7, "same", "de", "b", 4),
                   (7, "same", "de", "b", 4), (8, None, "de", "b", 0)]


def test_manifest_matches_plain_python(spark, rows):
    received = {i: (r[1].replace("\n", "") if r[1] and (r[0] or 1) % 2 == 0 else r[1]) for i, r in enumerate(rows)}
    df = spark.createDataFrame([(*r, received[i], "x") for i, r in enumerate(rows)],
                               "doc_id long, text string, lang string, source string, n_chars long, received string, root string")
    got = sorted(manifest.manifest(df, "received").collect(), key=repr)
    by_source = {}
    for i, (doc_id, text, lang, source, n_chars) in enumerate(rows):
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf((doc_id, source, lang, n_chars, text)),
                                                 leaf((doc_id, source, lang, n_chars, received[i]))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in sorted(by_source[s])]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    want = []
    for source, above in zip(order, tops):
        for (known, doc_id, node, came), path in zip(sorted(by_source[source]), trees[source][1]):
            want.append((doc_id if known else None, node, trees[source][0], root, digest(*path, *above), node == came))
    assert sorted([(*r[:5], r["verified"]) for r in got], key=repr) == sorted(want, key=repr)
    assert all((r["folded_root"] == root) == r["verified"] for r in got)


def test_one_row_and_no_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    alone = manifest.manifest(spark.createDataFrame([(1, "a", None, None, 1)], schema)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == leaf((1, None, None, 1, "a")) and alone["verified"]
    assert alone["proof_sha256"] == digest()
    assert manifest.manifest(spark.createDataFrame([], schema)).isEmpty()
