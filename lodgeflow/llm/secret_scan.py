"""Secrets in texts: known patterns, and strings that look random.

Patterns find assigned passwords and keys, access key ids and long hex strings.
Other strings of digits and letters are tested for randomness in the encoding
they seem to have (hex, base 32 or base 64):

* chi-squared: are all symbols of the encoding equally frequent?
* runs: do low and high symbols take turns as often as by chance?
* serial correlation: does a symbol tell anything about the next one?

A string that passes is a candidate.  Its p-value is the chance that ordinary
text of its length repeats symbols so rarely.  The share of false finds is held
at ``FALSE_SHARE`` within each class of lengths (Benjamini-Hochberg), over all
texts; for this only a small table of counts by p-value is formed.

All work is done by Spark's own functions; no text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Each kind, its pattern, and the pattern's group that must be so long.
BASE_KINDS = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
FALSE_SHARE = 0.01
# Strings that fail a test this clearly don't count as random.
TEST_LEVEL = 0.001

# Encodings: what their strings match, their symbols in order, and how often two
# symbols of ordinary text written with them are equal.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.12),
    ("^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 0.08),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065))

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans ``(start, rank, end, kind)`` of a pattern's leftmost matches.

    The text between matches and the matches themselves give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        long_enough = F.length(F.regexp_extract(pair["match"], pattern, group)) >= least
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(kind).alias("kind"))).cast(_SPANS)
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda seen: seen["spans"])
                  ).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    return F.array_sort(F.concat(*[
        pattern_spans(text, kind, pattern, group, least, rank)
        for rank, (kind, pattern, group, least) in enumerate(BASE_KINDS)]))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, slightly rounded up."""
    size = F.abs(z)
    tail = F.exp(-size * size / 2) / math.sqrt(2 * math.pi) * 4 / (3 * size + F.sqrt(size * size + 8))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def random_evidence(token: Column) -> Column:
    """How unlikely ordinary text is to look like ``token``, as ``-100 * log10(p)``.

    NULL if the token lacks digits or letters, or fails a test for randomness.
    """
    result = F.lit(None).cast("int")
    for matches, symbols, repeats in reversed(ENCODINGS):
        result = F.when(token.rlike(matches), _evidence_in(token, symbols, repeats)).otherwise(result)
    return F.when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), result)


def _evidence_in(token: Column, symbols: str, repeats: float) -> Column:
    size = len(symbols)
    plain = F.translate(token, "-_", "+/") if size == 64 else F.lower(token)
    n = F.length(token)
    places = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(symbols), c) - 1)
    squares = F.aggregate(F.array_distinct(F.split(plain, "")), F.lit(0).cast("double"), lambda total, c: total + F.pow(
        n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2)))
    zero = F.lit(0).cast("double")
    pairs = F.zip_with(F.slice(places, F.lit(1), n - 1), F.slice(places, F.lit(2), n - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, zero, lambda total, p: total + F.when(
        (p["a"] < size // 2) != (p["b"] < size // 2), 1.0).otherwise(0.0))
    middle = (size - 1) / 2
    products = F.aggregate(pairs, zero, lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))

    spread = 2 / (9 * (size - 1))
    chi_squared = (F.pow((squares * size / n - n) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread)
    runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(products) / F.sqrt(n - 1) / ((size ** 2 - 1) / 12)
    passed = ((upper_tail(chi_squared) > TEST_LEVEL) & (2 * upper_tail(runs) > TEST_LEVEL)
              & (2 * upper_tail(serial) > TEST_LEVEL))
    expected = n * (n - 1) / 2 * repeats
    ordinary = upper_tail((expected - (squares - n) / 2) / F.sqrt(expected))
    return F.when(passed, F.floor(-100 * F.log10(F.greatest(ordinary, F.lit(1e-20)))).cast("int"))


def length_class(length: Column) -> Column:
    """Lengths that are judged together: 16 to 31, 32 to 63, and so on."""
    return F.least(F.floor(F.log2(length)), F.lit(20)).cast("int")


def _candidates(text: Column, base: Column) -> Column:
    """Spans of strings to test that don't overlap a base span, with their evidence."""
    spans = pattern_spans(text, RANDOM, CANDIDATE, 0, 20, len(BASE_KINDS))
    free = F.filter(spans, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.transform(free, lambda s: F.struct(s.alias("span"), random_evidence(
        F.substring(text, s["start"] + 1, s["end"] - s["start"])).alias("evidence")))


def evidence_thresholds(docs: DataFrame) -> dict[int, int]:
    """The least evidence that counts, per class of lengths.

    Counts by class and p-value, a few thousand rows at most, are all that
    leaves the texts.
    """
    text = F.coalesce("text", F.lit(""))
    found = (docs.select(F.explode(_candidates(text, base_spans(text))).alias("c"))
             .select(length_class(F.col("c.span.end") - F.col("c.span.start")).alias("class"), "c.evidence"))
    counts = found.groupBy("class", "evidence").count()
    everything = Window.partitionBy("class")
    stronger = everything.orderBy(F.desc_nulls_last("evidence"))
    share = F.pow(F.lit(10.0), -F.col("evidence") / 100) * F.col("all") / F.col("so_far")
    rows = (counts.withColumn("all", F.sum("count").over(everything))
            .withColumn("so_far", F.sum("count").over(stronger))
            .where(F.col("evidence").isNotNull() & (share <= FALSE_SHARE))
            .groupBy("class").agg(F.min("evidence").alias("least")).collect())
    return {r["class"]: r["least"] for r in rows}


def with_secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``secret_spans``: ``(start, rank, end, kind)`` in code points, ordered.

    A NULL text counts as empty.  A column of that name is replaced; all others
    and repeated rows stay as they are.
    """
    least = evidence_thresholds(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("secret_spans", base_spans(text))
    if not least:
        return found
    table = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    random = F.transform(F.filter(_candidates(text, F.col("secret_spans")), lambda c: c["evidence"] >= F.try_element_at(
        table, length_class(c["span"]["end"] - c["span"]["start"]))), lambda c: c["span"])
    return found.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", random)))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span replaced by ``mark``; overlapping spans are one."""
    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        new = F.when(span["start"] >= seen["at"], F.concat(seen["parts"], F.array(gap, F.lit(mark)))
                     ).otherwise(seen["parts"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), new.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda seen: F.concat(
            F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts by pattern and all spans."""
    found = with_secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))
