"""Language identification with a linear-chain conditional random field.

Every word of a text gets a language.  A word's score per language is the sum
of learned weights of its features: the word itself (lexicon), its first and
last one to three letters (affixes) and its two- and three-letter parts
(n-grams), each hashed into a weight table.  Learned transitions between
neighbouring words keep single odd words from switching the language, and let
whole foreign passages do so.  Forward-backward gives each word's probabilities;
their mean over the text is the score of the document.

The model is fitted on a bounded sample: at most ``SAMPLE_PER_LANGUAGE``
labelled documents a language, drawn by hash from all of them, and one window
of ``WINDOW_WORDS`` words from each.  Training sequences join windows of
several documents, so that transitions between languages occur in them.
Prediction reads every word of every text.

Words are runs of bytes that are ASCII letters or belong to non-ASCII
characters, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.batches import bound_batches
from lodgeflow.llm.shingles import grouped, mix
from lodgeflow.operators.countries import broadcast_if_small

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 600
WINDOW_WORDS = 60
JOINED_WINDOWS = 4
TABLE_SIZE = 1 << 16
EPOCHS = 3
LEARNING_RATE = 0.15
# Long texts are labelled in blocks; words this near a block's edge are labelled
# with the block but counted in the neighbouring one.
BLOCK_WORDS = 256
MARGIN_WORDS = 16
# Features are made for this many bytes at a time, which bounds memory for texts of any length.
PIECE_BYTES = 1 << 17

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = np.uint64(0x100000001B3)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, first, starts)`` of the words in lower-case UTF-8 bytes.

    ``features[first[i]:first[i + 1]]`` are the table rows of word i, which
    starts at byte ``starts[i]``.
    """
    letter = _LETTER[data]
    edge = np.diff(np.concatenate(([False], letter, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.empty(0, np.int64), np.zeros(1, np.int64), starts
    codes = np.where(letter, data, 0).astype(np.uint64) + np.uint64(1)
    padded = np.concatenate((codes, np.ones(3, np.uint64)))
    two = padded[:-1] * _BASE + padded[1:]
    third = np.where(padded[1:-1] == 1, padded[1:-1], padded[2:])  # never a letter of the next word
    three = two[:-1] * _BASE + third
    word_of = np.cumsum(edge[:-1] == 1) - 1
    inside = np.flatnonzero(letter)
    lengths = ends - starts
    words = np.add.reduceat(np.concatenate((mix(codes * _BASE + _place(letter, starts, word_of)), [np.uint64(0)])),
                            np.column_stack((starts, ends)).ravel())[::2]
    last = ends - 1
    affixes = [codes[starts], codes[last],
               np.where(lengths > 1, two[starts], 1), np.where(lengths > 1, two[np.maximum(last - 1, 0)], 1),
               np.where(lengths > 2, three[starts], 1), np.where(lengths > 2, three[np.maximum(last - 2, 0)], 1)]
    per_word = [mix(a.astype(np.uint64) * np.uint64(31) + np.uint64(k)) for k, a in enumerate([words, *affixes])]
    per_letter = [mix(g[inside] * np.uint64(31) + np.uint64(20 + k)) for k, g in enumerate((two, three))]
    owners = np.concatenate([np.arange(len(starts))] * len(per_word) + [word_of[inside]] * 2)
    rows = (np.concatenate(per_word + per_letter) % np.uint64(TABLE_SIZE)).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(starts))
    return rows[order], np.concatenate(([0], np.cumsum(counts))), starts


def _place(letter: np.ndarray, starts: np.ndarray, word_of: np.ndarray) -> np.ndarray:
    """Each byte's distance from the start of its word."""
    return (np.arange(len(letter)) - starts[np.maximum(word_of, 0)]).astype(np.uint64)


def emissions(model: LanguageModel, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Score of each word (row) for each language: the sum of its features' weights
    over the root of their number."""
    if len(first) < 2:
        return np.zeros((0, len(model.languages)))
    total = np.add.reduceat(model.weights[features], first[:-1], axis=0)
    return total / np.sqrt(np.diff(first))[:, None]


def word_scores(model: LanguageModel, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(emissions, starts)`` of all words, made piece by piece; pieces end between words."""
    gaps = np.flatnonzero(~_LETTER[data])
    scores, places, at = [np.zeros((0, len(model.languages)))], [np.zeros(0, np.int64)], 0
    while at < len(data):
        gap = np.searchsorted(gaps, at + PIECE_BYTES)
        end = int(gaps[gap]) if gap < len(gaps) else len(data)
        features, first, starts = word_features(data[at:end])
        scores.append(emissions(model, features, first))
        places.append(starts + at)
        at = end
    return np.concatenate(scores), np.concatenate(places)


def marginals(scores: np.ndarray, transitions: np.ndarray,
              count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over equally long sequences.

    ``scores`` is sequences x words x languages.  Returns each word's
    probabilities and, if asked for, the expected counts of transitions, summed.
    """
    moves = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    steps = local.shape[1]
    now = local[:, 0]
    ahead[:, 0] = now = now / now.sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (now @ moves) * local[:, t]
        ahead[:, t] = now = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        back = (local[:, t + 1] * behind[:, t + 1]) @ moves.T
        behind[:, t] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    if not count_moves:
        return both, None
    pairs = ahead[:, :-1, :, None] * moves * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both, pairs.sum(axis=(0, 1))


def fitted(windows: list[tuple[str, str]]) -> LanguageModel:
    """Fit the field on ``(text window, language)`` rows by likelihood ascent."""
    languages = sorted({lang for _, lang in windows})
    model = LanguageModel(languages, np.zeros((TABLE_SIZE, len(languages)), np.float32),
                          np.zeros((len(languages), len(languages))))
    rng = np.random.default_rng(3)
    examples = []
    for text, lang in windows:
        words = text.lower().split()
        words *= -(-WINDOW_WORDS // max(1, len(words)))  # a short text is repeated
        features, first, _ = word_features(np.frombuffer(" ".join(words).encode("utf-8", "replace"), np.uint8))
        if len(first) > WINDOW_WORDS:
            examples.append((features, first, languages.index(lang)))
    squares = np.full_like(model.weights, 1e-6)
    for _ in range(EPOCHS if len(languages) > 1 else 0):
        order = rng.permutation(len(examples))
        order = np.resize(order, -(-len(order) // JOINED_WINDOWS) * JOINED_WINDOWS)
        for at in range(0, len(order), 16 * JOINED_WINDOWS):
            _step(model, squares, [examples[i] for i in order[at:at + 16 * JOINED_WINDOWS]])
    return model


def _step(model: LanguageModel, squares: np.ndarray, batch: list[tuple]) -> None:
    n = len(model.languages)
    features = np.concatenate([f[:first[WINDOW_WORDS]] for f, first, _ in batch])
    sizes = np.concatenate([np.diff(first[:WINDOW_WORDS + 1]) for _, first, _ in batch])
    first = np.concatenate(([0], np.cumsum(sizes)))
    truth = np.repeat([lang for _, _, lang in batch], WINDOW_WORDS).reshape(-1, JOINED_WINDOWS * WINDOW_WORDS)
    scores = emissions(model, features, first).reshape(*truth.shape, n)
    found, moves = marginals(scores, model.transitions, count_moves=True)
    error = (np.eye(n)[truth] - found).reshape(-1, n) / np.sqrt(sizes)[:, None]
    rows, where = np.unique(features, return_inverse=True)
    slope = np.zeros((len(rows), n))
    np.add.at(slope, where, np.repeat(error, sizes, axis=0))
    squares[rows] += slope ** 2
    model.weights[rows] += LEARNING_RATE * slope / np.sqrt(squares[rows])
    seen = np.zeros((n, n))
    np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    model.transitions += LEARNING_RATE * (seen - moves) / seen.sum() * n


def document_scores(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Mean word probabilities of each text; all 0 for a text without words."""
    n = len(model.languages)
    out = np.zeros((len(texts), n))
    for start, data, bounds in grouped(t.lower() if t else "" for t in texts):
        scores, starts = word_scores(model, data)
        if not len(starts):
            continue
        found = _labelled(scores, model.transitions, np.searchsorted(starts, bounds))
        counts = np.diff(np.searchsorted(starts, bounds))
        owners = np.repeat(np.arange(len(counts)), counts)
        for k in range(n):
            out[start:start + len(counts), k] = (
                np.bincount(owners, found[:, k], len(counts)) / np.maximum(counts, 1))
    return out


def _labelled(scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Word probabilities, document by document, in blocks of one shape.

    Blocks overlap by a margin; what is beyond a document's end gets no say,
    for its score is 0 for every language.
    """
    counts = np.diff(bounds)
    blocks = -(-counts // BLOCK_WORDS)
    owner = np.repeat(np.arange(len(counts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = bounds[owner] + nth * BLOCK_WORDS
    out = np.empty_like(scores)
    for at in range(0, len(begin), 512):
        part, own = begin[at:at + 512], owner[at:at + 512]
        where = part[:, None] + np.arange(-MARGIN_WORDS, BLOCK_WORDS + MARGIN_WORDS)
        inside = (where >= bounds[own][:, None]) & (where < bounds[own + 1][:, None])
        block = np.where(inside[:, :, None], scores[np.clip(where, 0, len(scores) - 1)], 0)
        found = marginals(block, transitions)[0]
        inside[:, :MARGIN_WORDS] = inside[:, -MARGIN_WORDS:] = False
        out[where[inside]] = found[inside]
    return out


def training_windows(labelled: DataFrame) -> list[tuple[str, str]]:
    """A bounded sample ``(text window, lang)`` of labelled documents.

    Per language, documents are dealt into ``SAMPLE_PER_LANGUAGE`` buckets by a
    hash of their id and each bucket's smallest hash is taken.  Only ids are
    aggregated; texts are read for the chosen rows alone.
    """
    key = F.xxhash64("doc_id")
    drawn = (labelled.groupBy("lang", F.pmod(key, F.lit(SAMPLE_PER_LANGUAGE)).alias("bucket"))
             .agg(F.min(key).alias("drawn")).select("drawn"))
    words = F.split(F.trim(F.regexp_replace("text", r"[^\p{L}]+", " ")), " ")
    spare = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)) + 1
    window = F.slice("words", (F.pmod(F.xxhash64(key), spare) + 1).cast("int"), WINDOW_WORDS)
    rows = (labelled.withColumn("key", key).join(broadcast_if_small(drawn), F.col("key") == F.col("drawn"), "left_semi")
            .select("doc_id", "lang", words.alias("words"))
            .select("doc_id", F.array_join(window, " ").alias("text"), "lang").collect())
    return [(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"]))]


def predicted_language(text: Column, model: Broadcast) -> Column:
    """``struct<lang_pred, score>`` of a text column; ``und`` and 0 without a letter."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = model.value
        for texts in batches:
            texts = texts.tolist()
            if not field.languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            found = document_scores(field, texts)
            best = found.argmax(axis=1)
            names = [field.languages[b] if s > 0 and has_letter(t) else UNDETERMINED
                     for b, s, t in zip(best, found.max(axis=1), texts)]
            score = np.where(np.array(names, object) == UNDETERMINED, 0.0, np.minimum(found.max(axis=1), 1.0))
            yield pd.DataFrame({"lang_pred": names, "score": score.astype(float)})

    return predict(text)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learned_field(docs: DataFrame) -> Broadcast:
    """The field learned from the labelled rows of ``docs``; without any it has no ``languages``."""
    bound_batches(docs.sparkSession)
    usable = (docs.where(~_held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
                         & F.col("text").isNotNull()))
    return docs.sparkSession.sparkContext.broadcast(fitted(training_windows(usable)))


def identified(docs: DataFrame, field: Broadcast | None = None) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``.

    The field learns from rows with text, ``lang`` and ``doc_id`` of which
    ``crc32(doc_id) % 4`` isn't 2; the others are held out.  Without labelled
    rows every text is ``und``.  A row without ``doc_id`` is never learned from.
    Columns of these names are replaced; all others stay.  A ``field`` that is
    given is used as it is.
    """
    field = field or learned_field(docs)
    return (docs.withColumn("held_out", _held_out())
            .withColumn("found", predicted_language(F.col("text"), field))
            .withColumns({"lang_pred": F.col("found.lang_pred"), "score": F.col("found.score")})
            .drop("found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text in ``documents``, with held-out rows marked."""
    return identified(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "held_out", "lang_pred", "score")
