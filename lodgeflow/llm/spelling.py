"""Groups of words that are spelled almost alike, found by pivotal grams.

Two words are near if one inserted, deleted or replaced character parts them.  A
word's pairs of neighbouring characters (grams) have one order for the whole
vocabulary, the rarest first.  A word's prefix are its first three grams in that
order, and all that rank like the third.  Its pivots are the two grams of the
prefix that don't overlap and are rarest together; dynamic programming finds them.

One edit spoils one of two pivots at most.  So of two near words, the one whose
prefix ends first has a pivot among the other's prefix.  The edit lies behind the
pivot or before it.  Either way the pivot keeps its place, counted from the end
that the edit spares, and the text up to that end is the same.  Of the text on the
other side, the first or the last few characters are the same.  These limits make
the keys by which pivots look for prefixes.  Pairs are verified by edit distance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.session import written

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_CHARS = 7
LEAST_COUNT = 2
# A form is found at least so many times as often as its variants.
FORM_RATIO = 10
# Grams are ranked in so many cells, whatever the alphabet.
GRAM_CELLS = 1 << 16

_PREFIX_GRAMS = 3
_PIVOTS = 2
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in the texts, with A to Z in lower case."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    word = F.when(F.col("word").rlike(r"[À-Þ]"), F.translate("word", _CAPITALS, _CAPITALS.lower())
                  ).otherwise(F.lower("word"))
    return found.select("doc_id", word.alias("word"))


def pivots(places: list[int], costs: list[float], count: int = _PIVOTS) -> tuple[int, ...]:
    """The ``count`` places, two apart at least, that cost least together.

    ``places`` ascend.  Row by row, the table holds the cheapest choice of 0, 1,
    2, ... places among the first ones.
    """
    table = [[(0.0, ())] + [None] * count]
    for i, place in enumerate(places):
        free = i
        while free and places[free - 1] > place - 2:
            free -= 1
        row = list(table[i])
        for n in range(count):
            before = table[free][n]
            if before is not None:
                choice = before[0] + costs[i], (*before[1], place)
                row[n + 1] = choice if row[n + 1] is None else min(row[n + 1], choice)
        table.append(row)
    return table[-1][count][1]


def place_keys(word: str, place: int, least_chars: int) -> set[int]:
    """Keys that a near word shares if the gram at ``place`` survives the edit."""
    keys = set()
    for side, same, other, near_end in (("<", word[:place + 2], word[place + 2:], place),
                                        (">", word[place:], word[:place], len(word) - 2 - place)):
        # Both words have twice so many characters on the other side.
        few = max(0, least_chars - 2 - near_end) // 2
        for edge, part in (("a", other[:few]), ("b", other[len(other) - few:])) if few else (("", ""),):
            keys.add(zlib.crc32(f"{side}{edge}{same} {part}".encode()))
    return keys


def _searches(words: DataFrame, least_chars: int) -> DataFrame:
    """``(word, n, last, prefix_keys, pivot_keys)``; ``last`` is the rank at which the prefix ends."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.crc32(F.substring("word", i, F.lit(2))))
    counts = {r["cell"]: r["count"] for r in words.select(F.explode(F.array_distinct(grams)).alias("gram"))
              .groupBy((F.col("gram") % GRAM_CELLS).cast("int").alias("cell")).count().collect()}
    rank = {cell: i for i, cell in enumerate(sorted(counts, key=lambda cell: (counts[cell], cell)))}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[str, int] = {}
        for batch in batches:
            lasts, prefix_keys, pivot_keys = [], [], []
            for word in batch.column(0).to_pylist():
                found = []
                for i in range(len(word) - 1):
                    gram = word[i:i + 2]
                    if gram not in cells:
                        cells[gram] = zlib.crc32(gram.encode()) % GRAM_CELLS
                    found.append(cells[gram])
                ranks = [rank[cell] for cell in found]
                last = sorted(ranks)[_PREFIX_GRAMS - 1]
                prefix = [i for i, r in enumerate(ranks) if r <= last]
                keys = {i: place_keys(word, i, least_chars) for i in prefix}
                chosen = pivots(prefix, [counts[found[i]] for i in prefix])
                lasts.append(last)
                prefix_keys.append(list(set().union(*keys.values())))
                pivot_keys.append(list(set().union(*(keys[i] for i in chosen))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lasts, pa.int32()),
                 pa.array(prefix_keys, pa.list_(pa.int64())), pa.array(pivot_keys, pa.list_(pa.int64()))],
                names=["word", "n", "last", "prefix_keys", "pivot_keys"])

    return words.select("word", "n").mapInArrow(
        search, "word string, n long, last int, prefix_keys array<long>, pivot_keys array<long>")


def near_words(words: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(word, n, other, other_n)`` for each two near words of ``(word, n)``, in both directions.

    Words must be distinct, not NULL, and of ``least_chars`` characters, which are 4 at least.
    """
    if least_chars < 4:
        raise ValueError("words of fewer than 4 characters don't have two grams apart")
    searches = written(_searches(words, least_chars), "word-searches")
    pivot = searches.select("word", "n", "last", F.explode("pivot_keys").alias("key"))
    prefix = searches.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                             F.col("last").alias("other_last"), F.explode("prefix_keys").alias("key"))
    pairs = (pivot.join(prefix, "key")
             .where((F.col("last") <= F.col("other_last")) & (F.col("word") != F.col("other"))
                    & (F.abs(F.length("word") - F.length("other")) <= 1)
                    & (F.levenshtein("word", "other", 1) == 1)))
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"),
                             F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                      F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def spelling_groups(words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT,
                    ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct ``word`` of a table of words.

    Words count that have ``least_chars`` characters and occur ``least_count``
    times (``n``).  ``form`` is the most frequent near word (of equal ones the
    first by code points) if it occurs ``ratio`` times as often at least, else
    NULL.  ``root`` is the word at the end of the chain of forms.  NULL words are
    left out; an empty table gives no rows; other columns are ignored.
    """
    counted = written(words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = (near_words(counted, least_chars).groupBy("word")
            .agg(F.count("*").alias("n_near"), best.alias("best")))
    formed = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    found = written(counted.join(near, "word", "left").withColumn("best", formed)
                    .select("word", "best.form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            (-F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = _chain_ends(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _chain_ends(forms: DataFrame) -> DataFrame:
    """``(word, root)`` with each root replaced by its own until none has one.

    Every round doubles the steps, and counts grow along a chain, so rounds are few.
    """
    while True:
        forms = written(forms, "spelling-roots")
        following = broadcast_if_small(forms.select(F.col("word").alias("root"), F.col("root").alias("next")))
        if forms.join(following, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the words of all ``documents``."""
    return spelling_groups(text_words(spark.read.parquet(f"{data_dir}/documents.parquet")))
