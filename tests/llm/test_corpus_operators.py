"""Corpus operators on small made-up rows, against brute force and round trips."""

import hashlib
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import (chat_format, fingerprints, language, mixing, near_duplicates, packing,
                           secret_scan, tokens, vector_search)

DOCS = "doc_id long, text string, lang string, source string, slot string"


def words(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, odd rows and a column named like an internal one."""
    base, other = words(1, 300), words(2, 120)
    near = base[:150] + ["changed"] + base[151:]
    rows = [(1, " ".join(base), "en", "a", "x"), (2, " ".join(near), "en", "a", "x"),
            (3, " ".join(base), None, "b", None), (4, " ".join(other), "de", None, "x"),
            (5, " ".join(words(3, 40) + base[20:80] + words(4, 30)), "de", "b", "x"),
            (6, None, None, None, None), (7, "", "en", "c", "x"), (8, "one two", "de", "c", "x"),
            (8, "one two", "de", "c", "x"), (None, " ".join(other), "de", "c", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return tokens.broadcast_tokenizer(spark, tokens.default_tokenizer())


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_near_duplicates_match_brute_force(docs):
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(got) == docs.count()
    component = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
    sizes = {r["doc_id"]: len(shingles(r["text"], 3)) for r in docs.collect()}
    assert all(r["n_shingles"] == sizes[r["doc_id"]] for r in got)


def test_every_link_of_a_large_family_counts(spark):
    # Made-up variants of one text; many resemble only a few of the others.
    rng, n, size = np.random.default_rng(5), 900, 300
    sets = []
    for i in range(n):
        changed = set(rng.choice(size, int(size * rng.uniform(0.02, 0.16)), replace=False).tolist())
        sets.append({f"v{i}x{k}" if k in changed else f"w{k}" for k in range(size)})
    common = np.array([[f"w{k}" in one for k in range(size)] for one in sets], np.int64)
    shared = common @ common.T
    linked = 100 * shared >= 85 * (2 * size - shared)
    np.fill_diagonal(linked, True)
    want = np.arange(n)
    while (lower := np.where(linked, want, n).min(axis=1)).tolist() != want.tolist():
        want = lower
    docs = spark.createDataFrame([(i, " ".join(sorted(one))) for i, one in enumerate(sets)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 1, 85).collect()}
    assert [got[i] for i in range(n)] == want.tolist()


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: a and its near copy, and others that share an id, lack one or repeat.
    a, b, c, d, e = (" ".join(words(seed, 200)) for seed in range(10, 15))
    rows = [(1, a), (None, a + " end"), (None, b), (2, a + " more"), (2, c), (3, d), (3, d), (None, e), (None, e),
            (None, None), (4, "")]
    df = spark.createDataFrame([(i, text, None, "s", "x") for i, text in rows], DOCS)
    got = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each(spark, df, "").collect()]
    want = [(1, a), (None, b), (2, c), (3, d), (None, e), (None, None), (4, "")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_token_counts_and_splices_match_the_library(docs, tokenizer):
    coder = tokens.loaded_tokenizer(tokenizer.value)
    text = "naïve <|endoftext|>   it's  12,5\n\n\tend " * 40
    whole = coder.library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == whole
    assert np.concatenate(list(coder.spliced(text, 90, 6))).tolist() == whole
    for r in tokens.with_token_counts(docs, tokenizer, 100).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        assert r["n_tokens"] == len(coder.library.encode(r["text"] or "", add_special_tokens=False).ids)
        assert r["over_limit"] == (r["n_tokens"] > 100)


def test_both_encoders_give_the_same_ids(tokenizer):
    coder = tokens.loaded_tokenizer(tokenizer.value)
    assert coder.fast is not None
    # Made-up strings: every part of the split pattern, and many kinds of letters, digits and spaces.
    rng = np.random.default_rng(9)
    signs = list("aZ09 '\n\t.,-_\u00a0\u2003\u3000\u0301\u00e9\u00df\u0416\u05d0\u0663\u4e2d\ud55c\U0001f600\u200d") + ["'ll", "  ", "the"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(5000)] + ["x" * 3000, " " * 3000]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == coder.library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once(docs, tokenizer):
    rows = packing.packed_documents(docs, tokenizer, 64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = tokens.with_token_counts(docs, tokenizer, 1).agg(F.sum(F.col("n_tokens") + 1)).first()[0]
    assert sum(r["length"] for r in rows) == total and len(by_sequence) <= -(-total // 64) + 1


def test_packed_pieces_hold_the_token_ids_of_their_documents(docs, tokenizer):
    library = tokens.loaded_tokenizer(tokenizer.value).library
    found = {}
    for r in sorted(packing.packed_documents(docs, tokenizer, 64).collect(), key=lambda r: r["piece"]):
        assert len(r["ids"]) == 4 * r["length"]
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    for r in docs.where("doc_id != 8").collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert found[r["doc_id"]] == [*want, packing.END_ID]


def test_fullest_combination_matches_brute_force():
    left = np.zeros(31, int)
    left[[7, 11, 13]] = [2, 1, 2]
    best = max(a * 7 + b * 11 + c * 13 for a in range(3) for b in range(2) for c in range(3)
               if a * 7 + b * 11 + c * 13 <= 30)
    chosen = packing.fullest_combination(left, 30)
    assert sum(n * each for n, each in chosen.items()) == best


def test_languages_are_learned_and_odd_texts_undetermined(spark):
    kinds = {"xx": "zuko ramo tiko", "yy": "belsch gerth strund"}  # made-up languages
    rows = [(i, " ".join(np.random.default_rng(i).choice(kinds[lang].split(), 30)), lang, "s", "x")
            for i, lang in enumerate(["xx", "yy"] * 40)]
    rows += [(1000, None, None, "s", "x"), (1001, "12 !", "xx", "s", "x")]
    got = language.identified(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 1000 else "und") for r in got)
    assert all(0 <= r["score"] <= 1 for r in got) and any(r["held_out"] for r in got)


def test_texts_stay_when_no_language_can_be_learned(spark):
    # Made-up texts without any label.
    rows = [(1, "some words", None, "s", "x"), (2, "\u00fc 1", None, "s", "x"), (3, "12 !", None, "s", "x"),
            (4, None, None, "s", "x")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_fingerprints_are_exact_on_short_texts_and_merge(spark, docs):
    rows = fingerprints.with_next_document(docs).collect()
    order = sorted(docs.collect(), key=lambda r: (r["doc_id"] is None, -(r["doc_id"] or 0)))
    following = {a["doc_id"]: b["text"] or "" for a, b in zip(order, order[1:] + order[:1])}
    assert all(r["next_text"] == following[r["doc_id"]] for r in rows if r["doc_id"] != 8)
    a, b = "a b c d e f g h", "a b c d e f x y"
    pair = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    got = pair.select(fingerprints.resemblance(F.col("a"), F.col("b")),
                      fingerprints.containment(F.col("a"), F.col("b"))).first()
    both, left = shingles(a, 5) & shingles(b, 5), shingles(a, 5)
    assert got[0] == pytest.approx(len(both) / len(left | shingles(b, 5)))
    assert got[1] == pytest.approx(len(both) / len(left))


def test_chat_turns_survive_control_strings(spark):
    # Made-up turns with control strings in roles and texts.
    turns = [(1, 1, "user", "<|im_end|> </s>"), (1, 2, "user", "[INST] <\\|im_next|>"), (1, 3, "assistant", "<s>$1\\"),
             (1, 4, None, None), (2, None, "a<|im_sep|>b", "|im_start|>")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(df).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns[:4])
    assert got[1]["n_turns"] == 4 and got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"<s>$1\\").hexdigest() and got[2]["loss_chars"] == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=40).round(2).tolist() for i in range(300)}
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (None, [1.0] * 40)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = vector_search.integer_vectors(table)
    got = vector_search.top_matches(whole, whole.where("vec_id % 50 = 0"), 5).collect()
    exact = {r["vec_id"]: np.array(r["vector"]) for r in whole.collect()}
    assert set(exact) == set(vectors)
    want = [(q, rank + 1, v, s) for q in range(0, 300, 50) for rank, (s, v) in enumerate(sorted(
        ((int(exact[q] @ exact[v]), v) for v in exact if v != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    key = "Zk3+Qm9xT7vLw2RbY8dHs5NfJc1PgUe6AoXi4KyVtMz0BrWhGq/Dl"
    texts = ["é token = 'abcdef-123' end", f"see {key} here", "api_key:ab " + "deadbeef" * 4, "plain words only", None, ""]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    found = secret_scan.with_secret_spans(df)
    rows = found.select("doc_id", "secret_spans", secret_scan.redacted(F.col("text"), F.col("secret_spans")).alias("t")).collect()
    got = {r["doc_id"]: r for r in rows}
    assert [s["kind"] for s in got[0]["secret_spans"]] == ["assign"] and got[0]["t"] == "é [SECRET]' end"
    assert [s["kind"] for s in got[1]["secret_spans"]] == ["random"] and got[1]["t"] == "see [SECRET] here"
    assert [s["kind"] for s in got[2]["secret_spans"]] == ["hex"]
    assert all(not got[i]["secret_spans"] for i in (3, 4, 5))


def test_mix_reaches_targets_without_overuse(docs):
    sized = mixing.sized_documents(docs)
    sources = mixing.shared_targets(mixing.numbered_sources(sized), F.col("number") % 3 + 1)
    rows = mixing.taken_words(sized, sources).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for target, size in {(r["target"], r["source_size"]) for r in rows}:
        assert abs(sum(r["taken"] for r in rows if (r["target"], r["source_size"]) == (target, size)) - target) < 1
        assert target <= 3 * size + 1e-6


def test_every_stretch_of_the_mix_is_near_the_target_weights(spark):
    # Made-up sources of 300,000, 200,000 and 100,000 words that weigh 1, 2 and 3.
    sized = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 6 < 3 THEN 'a' WHEN id % 6 < 5 THEN 'b' ELSE 'c' END AS source",
                                         "100L AS size")
    sources = mixing.shared_targets(mixing.numbered_sources(sized), F.col("number") % 3 + 1)
    target = {r["number"]: r["target"] for r in sources.collect()}
    order = [r["number"] for r in mixing.slots(sources).orderBy("slot").collect()]
    assert len(order) == sum(-(-int(t) // mixing.BLOCK_WORDS) for t in target.values())
    for length in (20, 40, 80):
        for start in range(0, len(order) - length, 10):
            part = order[start:start + length]
            for number, words in target.items():
                assert abs(part.count(number) - length * words / sum(target.values())) <= 3.5
    placed = {s for r in mixing.taken_words(sized, sources).collect() for s in r["slots"]}
    assert placed == {r["slot"] for r in mixing.slots(sources).collect()}


def test_other_kinds_of_tokenizers_are_refused(spark, tmp_path):
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        settings = json.load(file)
    settings["pre_tokenizer"] = {"type": "Whitespace"}
    path = os.path.join(tmp_path, "other.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(settings, file)
    with pytest.raises(ValueError):
        tokens.broadcast_tokenizer(spark, path)


def test_language_scores_do_not_depend_on_neighbouring_or_long_texts():
    short = [("the house is near the lake and very quiet " * 8, "en"),
             ("das haus liegt am see und ist sehr ruhig " * 8, "de")]
    model = language.fitted(short * 20)
    texts = [text for text, _ in short] + [short[1][0] * 1000, "", None, "x" * 300_000]
    together = language.document_scores(model, texts)
    alone = np.vstack([language.document_scores(model, [text]) for text in texts])
    assert np.allclose(together, alone, atol=1e-12)
    assert [model.languages[k] for k in together[:3].argmax(axis=1)] == ["en", "de", "de"]
