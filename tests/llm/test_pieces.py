"""Piece ids, byte spans and decoded texts against the SentencePiece library."""

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from lodgeflow.llm import pieces

TEXTS = ["", " ", "  ", "a", " a", "The house,  the   garden ", "naïve café\n\nnew line\tend\n", "▁▁a ▁ b▁", "a▁ b",
         "<s> </s> <unk> <0x0A>", "ｆｕｌｌ　width ﬁne ½ ﷺ ①", "é Å", "​ x  y 　", "\x01 \x00 b",
         "\U0001f600\U0001f600 日本語 텍스트", "x" * 300 + " " + "é" * 70]


@pytest.fixture(scope="module")
def model_bytes():
    with open(pieces.default_model(), "rb") as file:
        return file.read()


def with_rules(data, **settings):
    """The model with the character map of a rule that the library ships."""
    model = ModelProto.FromString(data)
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model.normalizer_spec.CopyFrom(NormalizerSpec.FromString(rules))
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = settings["single_spaces"]
    return model.SerializeToString()


def random_texts(n):
    # Made-up strings of letters, spaces, marks and signs with a mapped form.
    rng = np.random.default_rng(3)
    signs = list("ab e,.\n\t    ▁́̈ 　 ÅÅﬁ½①ﾊﾞ한한\x07​﻿é😀")
    return ["".join(rng.choice(signs, rng.integers(1, 25))) for _ in range(n)]


@pytest.mark.parametrize("rules", ["own", "mapped", "mapped with single spaces"])
def test_ids_equal_the_library(model_bytes, rules):
    data = model_bytes if rules == "own" else with_rules(model_bytes, single_spaces="single" in rules)
    encoder, library = pieces.PieceEncoder(data), SentencePieceProcessor(model_proto=data)
    texts = TEXTS + random_texts(3000)
    for text, (ids, spans) in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text
        assert len(spans) == len(ids) and (spans[:, 0] <= spans[:, 1]).all()
        assert (np.diff(spans[:, 0].astype(int)) >= 0).all() and (spans <= len(text.encode())).all()


def test_spans_are_those_of_the_library(model_bytes):
    encoder = pieces.PieceEncoder(model_bytes)
    for text, (ids, spans) in zip(TEXTS, encoder.encode(TEXTS)):
        for piece, (begin, end) in zip(encoder.library.encode(text, return_type="proto").pieces, spans.tolist()):
            if not piece.piece.startswith("<0x"):
                assert (piece.begin, piece.end) == (begin, end)
        # Together they cover every byte once.
        assert [b for a, e in spans.tolist() for b in range(a, e)] == list(range(len(text.encode())))


def test_a_mapped_character_is_the_source_of_all_its_pieces(model_bytes):
    encoder = pieces.PieceEncoder(with_rules(model_bytes, single_spaces=True))
    text = "x ①  ﬁ"
    ids, spans = encoder.encode([text])[0]
    raw = text.encode()
    shown = [(encoder.library.id_to_piece(int(i)), raw[a:b].decode()) for i, (a, b) in zip(ids, spans)]
    assert shown == [("▁x", "x"), ("▁", " "), ("1", "①"), ("▁fi", " ﬁ")]


def test_odd_rows_keep_their_place(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "x"), (None, "", None), (3, "long " * 20000, "x")]
    model = pieces.broadcast_model(spark, pieces.default_model())
    got = pieces.encoded_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model).collect()
    library = pieces.loaded_encoder(model.value).library
    assert sorted(repr((r["doc_id"], r["decoded"])) for r in got) == sorted(repr((i, t or "")) for i, t, _ in rows)
    for r in got:
        want = library.encode(r["decoded"], add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and len(r["spans"]) == 8 * (len(want) - 2)
    assert pieces.encoded_documents(spark.createDataFrame([], "doc_id long, text string"), model).isEmpty()
