"""Byte-level BPE token counts and ids of whole texts.

The tokenizer file is read once on the Spark driver and broadcast, so executors
need no copy of it.  Texts are encoded in two ways:

* A text of up to ``CHUNK_CHARS`` is encoded as a whole, by ``tiktoken`` with the
  same vocabulary.  It gives the same ids in less than half the time, but knows
  neither offsets nor special strings, so texts with those go to ``tokenizers``.
* A longer text is encoded by ``tokenizers`` in overlapping chunks with offsets.  Neighbouring
  chunks are spliced at the last place inside their overlap where white space
  follows another character and both encodings start a token.  If the overlap has none, it is widened, in the end
  to the whole left chunk, which then grows.  Memory is bounded by the chunk,
  unless a text has no white space at all.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.batches import bound_batches

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9

# How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern of byte-level BPE understands it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BREAK = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The text of a byte-level BPE tokenizer file, for the executors.

    Other kinds of tokenizers are refused: their texts can't be cut this way.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    loaded_tokenizer(text)
    bound_batches(spark)
    return spark.sparkContext.broadcast(text)


@lru_cache(maxsize=2)
def loaded_tokenizer(text: str) -> PieceTokenizer:
    return PieceTokenizer(text)


class PieceTokenizer:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, text: str):
        settings = json.loads(text)
        split = settings.get("pre_tokenizer") or {}
        if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != (
                "ByteLevel", False, True) or settings.get("normalizer"):
            raise ValueError("only byte-level BPE without prefix space and normalizer can be cut at spaces")
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = tuple(t["content"] for t in settings.get("added_tokens") or [])
        self.fast = _same_encoding(settings["model"], self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes an id."""
        return [np.array(self._ids(text), "<u4").tobytes() if len(text) <= CHUNK_CHARS
                else b"".join(ids.tobytes() for ids in self.spliced(text)) for text in texts]

    def _ids(self, text: str) -> list[int]:
        if self.fast is None or any(special in text for special in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def spliced(self, text: str, chunk: int = CHUNK_CHARS,
                overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
        """The ids of a long text, part by part, from overlapping chunks."""
        start, end = 0, min(chunk, len(text))
        ids, begins = self._with_offsets(text, start, end)
        while end < len(text):
            width, place = overlap, None
            while place is None:
                begin = max(start, end - width)
                stop = min(begin + max(chunk, 2 * width), len(text))
                after, after_begins = self._with_offsets(text, begin, stop)
                place = _common_start(text, begin, end, begins, after_begins)
                if place is None and begin == start:
                    break
                width *= 2
            if place is None:  # no break in the whole left chunk: it takes in the right one
                end, ids, begins = stop, after, after_begins
                continue
            yield ids[:np.searchsorted(begins, place)]
            kept = np.searchsorted(after_begins, place)
            start, end, ids, begins = place, stop, after[kept:], after_begins[kept:]
        yield ids

    def _with_offsets(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode(text[start:end], add_special_tokens=False)
        begins = np.fromiter((b for b, _ in found.offsets), np.int64, len(found.ids))
        return np.array(found.ids, "<u4"), begins + start


def _same_encoding(model: dict, special: tuple[str, ...]) -> tiktoken.Encoding | None:
    """The model for ``tiktoken``, which merges bytes in the order of ids; None if the model has another order."""
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    joined = [vocabulary.get("".join(pair), -1) for pair in merges]
    if joined != list(range(256, 256 + len(merges))) or len(vocabulary) != 256 + len(merges):
        return None
    # The vocabulary writes a printable byte as its own character, the others as those from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _common_start(text: str, begin: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last place in the overlap where white space follows a character and
    both encodings start a token."""
    places = [m.start() for m in _BREAK.finditer(text, begin + 1, end)]
    shared = np.intersect1d(np.intersect1d(places, left), right)
    return int(shared[-1]) if len(shared) else None


def token_count(text: Column, tokenizer: Broadcast) -> Column:
    """Number of tokens of a text column, without added special tokens; NULL counts as empty."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = loaded_tokenizer(tokenizer.value)
        for texts in batches:
            yield pd.Series([len(ids) // 4 for part in in_groups(texts.tolist())
                             for ids in encoder.encode(part)], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def in_groups(texts: list[str], chars: int = 1 << 21) -> Iterator[list[str]]:
    """Cut a list of texts into runs of bounded size."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def with_token_counts(docs: DataFrame, tokenizer: Broadcast, limit: int) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    A NULL text counts as empty: no bytes and no tokens.  A NULL ``doc_id`` and
    repeated rows are kept as they are; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Tokens of every text in ``documents`` and whether they exceed ``limit``."""
    tokenizer = broadcast_tokenizer(spark, tokenizer_path or default_tokenizer())
    return with_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, limit)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
