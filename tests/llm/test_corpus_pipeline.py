"""The corpus pipeline on made-up documents with odd rows and clashing columns."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

# Columns of these names are used inside the operators.
CLASHING = ["found", "drawn", "lang_pred", "score", "held_out", "judged_id", "chosen", "component", "node", "secret_spans",
            "copies", "copy", "taken_id", "row", "size", "ids"]


def made_up_documents(spark):
    rng = np.random.default_rng(6)
    kinds = {"xx": "zuko ramo tiko lami", "yy": "belsch gerth strund wolf"}  # made-up languages
    rows = [(i, " ".join(rng.choice(kinds[lang].split(), 40)) + f" n{i} n{i + 1} n{i + 2}", lang, "ab"[i % 5 == 0], 1)
            for i, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(500, rows[0][1], "xx", "a", 1), (7, "other words under a known id " * 9, "xx", None, 1),
             (None, "zuko ramo no id " * 12, None, "b", None), (501, None, None, None, None), (502, "12 !", "xx", "a", 4),
             (503, "zuko password = 'abcdef-1234' ramo " * 5, "xx", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(name)
                              for name in CLASHING])


def test_other_columns_survive_every_stage(spark):
    docs = made_up_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.written(kept, "test-stage")
        for r in docs.collect():
            assert all(r[c] == f"{c} of {'none' if r['doc_id'] is None else r['doc_id']}" for c in CLASHING), name
    rows = docs.collect()
    ids = [r["doc_id"] for r in rows]
    assert not {500, 501, 502} & set(ids) and {0, 7, None, 503} <= set(ids)
    assert len({r["text"] for r in rows if r["doc_id"] == 7}) == 2
    assert all("abcdef" not in r["text"] for r in rows)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(ids)
