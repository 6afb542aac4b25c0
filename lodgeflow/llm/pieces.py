"""SentencePiece encoding that knows which bytes of a text each piece stands for.

A model normalises text before it looks for pieces.  Its compiled character map
is a trie of byte sequences and their replacements; at every place of a text the
longest mapped prefix is replaced, and one character is copied if there is none.
Here this step keeps, for every byte of the normal form, the source bytes it came
from.  The pieces that the library finds in the normal form are then projected
through that record to byte spans of the original text.

Runs of plain characters, which no mapped sequence can begin in, are copied at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lodgeflow.llm.batches import bound_batches
from lodgeflow.llm.tokens import in_groups

# How pieces write a space.
SPACE_SIGN = "▁"
_SIGN_BYTES = SPACE_SIGN.encode()


class CharacterMap:
    """A model's compiled character map.

    It holds the size of the trie in bytes, the trie as an array of 32-bit units,
    and the replacements, each ended by a zero byte.  A unit tells the byte that
    leads to it, where its children lie, and whether a mapped sequence ends there.
    """

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data[4:4 + size], "<u4").tolist()
        self.replacements = data[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped sequence that starts at ``at``."""
        if not self.units:
            return None
        node, found = _children(self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[i]:
                break
            ends_here = self.units[node] >> 8 & 1
            node ^= _children(self.units[node])
            if ends_here:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start:self.replacements.index(b"\0", start)]

    def ascii_starts(self) -> set[int]:
        """First bytes of the mapped sequences that are all ASCII."""
        starts = set()
        for first in range(0x80):
            paths = [(_children(self.units[0]) ^ first, first)] if self.units else []
            while paths and first not in starts:
                node, byte = paths.pop()
                if node < len(self.units) and self.units[node] & 0x800000FF == byte:
                    if self.units[node] >> 8 & 1:
                        starts.add(first)
                    below = _children(self.units[node])
                    paths += [(below ^ b, b) for b in range(1, 0x80)]
        return starts


def _children(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes texts to piece ids with byte spans, and decodes ids."""

    def __init__(self, data: bytes):
        model = ModelProto.FromString(data)
        rules, kinds = model.normalizer_spec, ModelProto.SentencePiece
        if (not model.trainer_spec.byte_fallback or not rules.escape_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError("only models with byte fallback, without spaces after words and without symbols "
                             "defined by users can be followed to the bytes of a text")
        self.library = SentencePieceProcessor(model_proto=data)
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.first_space = " " if rules.add_dummy_prefix else ""
        self.single_spaces = rules.remove_extra_whitespaces
        starts = self.characters.ascii_starts()
        plain = b"".join(rb"\x%02x" % c for c in range(0x21, 0x7F) if c not in starts)
        # A mapped sequence may begin with a plain character before one beyond ASCII.
        self._plain = re.compile(rb"[%s](?:[%s]| (?=[%s]))*(?![\x80-\xff])" % (plain, plain, plain)) if plain else None
        # Bytes of a piece in the normal form, where a space is one byte.
        self.widths = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE_SIGN, " ").encode())
                                for p in model.pieces], np.int64)
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        rules.escape_whitespaces = True
        self.normal_library = SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(ids, spans)`` of each text; a span is the first byte and the one after the last.

        The pieces of one mapped character share its span, and a space that the
        model puts before a text has no bytes.
        """
        forms = [self.normal_form(text) for text in texts]
        encoded = []
        for (_, source), found in zip(forms, self.normal_library.encode([form for form, _ in forms], num_threads=1)):
            ids = np.array(found, "<u4")
            ends = np.cumsum(self.widths[ids])
            begins = ends - self.widths[ids]
            if source is None:
                begins, ends = (np.maximum(at - len(self.first_space), 0) for at in (begins, ends))
            elif len(ids):
                begins, ends = source[begins, 0], source[ends - 1, 1]
            encoded.append((ids, np.stack([begins, ends], axis=1).astype("<u4")))
        return encoded

    def normal_form(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normal form of a text and its source.

        The source is the first and the last byte (exclusive) behind each byte of
        the form, or None if the form is the text after the model's first space.
        """
        if not text:
            return "", None
        if not self.characters.units and SPACE_SIGN not in text and not self.single_spaces:
            return self.first_space + text, None
        raw, form, source, at = text.encode(), [self.first_space.encode()], [np.zeros((len(self.first_space), 2), int)], 0
        after_space = self.single_spaces
        while at < len(raw):
            run = self._plain and self._plain.match(raw, at)
            if run:
                new, length = run[0], len(run[0])
                bounds = np.arange(at, at + length)[:, None] + (0, 1)
            else:
                new, length, bounds = self._replaced(raw, at)
            if after_space:
                stripped = new.lstrip(b" ")
                dropped = len(new) - len(stripped)
                if dropped and len(form) > 1:  # the last space of a run stands for all of it
                    source[-1][-1] = bounds[dropped - 1]
                bounds, new = bounds[dropped:], stripped
            if new:
                after_space = self.single_spaces and new.endswith(b" ")
                if new == _SIGN_BYTES:  # the model can't tell this sign from a space
                    new, bounds = b" ", np.array([(at, at + length)])
                form.append(new)
                source.append(bounds)
            at += length
        normal = b"".join(form)
        if self.single_spaces:
            normal = normal.rstrip(b" ")
        return normal.decode(), np.concatenate(source)[:len(normal)]

    def _replaced(self, raw: bytes, at: int) -> tuple[bytes, int, np.ndarray]:
        """The next bytes of the normal form, how many bytes they stand for, and their source."""
        found = self.characters.longest_prefix(raw, at)
        if found:
            length, new = found
            return new, length, np.tile((at, at + length), (len(new), 1))
        lead = raw[at]
        length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        return raw[at:at + length], length, np.arange(at, at + length)[:, None] + (0, 1)


@lru_cache(maxsize=2)
def loaded_encoder(data: bytes) -> PieceEncoder:
    return PieceEncoder(data)


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a SentencePiece model file, for the executors."""
    with open(path, "rb") as file:
        data = file.read()
    loaded_encoder(data)
    bound_batches(spark)
    return spark.sparkContext.broadcast(data)


def encoded_documents(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``(doc_id, ids, spans, decoded)`` for every row of ``docs``.

    ``ids`` are a text's piece ids between the model's begin and end ids, and
    ``spans`` two numbers for each of them but those two: the first byte of the
    text's UTF-8 that the piece stands for, and the byte after its last.  Both are
    little-endian 32-bit integers.  ``decoded`` is the text that the ids give.
    A NULL text counts as empty.  A NULL ``doc_id`` and repeated rows are kept as
    they are; an empty table gives no rows; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_encoder(model.value)
        begin, end = encoder.library.bos_id(), encoder.library.eos_id()
        for batch in batches:
            at = 0
            for texts in in_groups(batch.column(1).to_pylist()):
                found = encoder.encode(texts)
                ids = [np.concatenate(([begin], one, [end])).astype("<u4") for one, _ in found]
                decoded = encoder.library.decode([one.tolist() for one in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([one.tobytes() for one in ids], pa.binary()),
                     pa.array([spans.tobytes() for _, spans in found], pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "spans", "decoded"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id long, ids binary, spans binary, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the piece ids, byte spans and decoded texts of all ``documents``."""
    model = broadcast_model(spark, model_path or default_model())
    found = encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return found.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.sha2("spans", 256).alias("spans_sha256"))


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
