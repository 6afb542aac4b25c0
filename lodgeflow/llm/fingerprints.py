"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint holds the ``SIZE`` smallest distinct hashes of the runs of five
words (bottom-k sketch).  Those of two texts, or of parts of a corpus, merge
into the fingerprint of both together.  From fingerprints alone follow how much
two texts share (``resemblance``), how much of one lies in the other
(``containment``) and how many shingles there are (``distinct_shingles``).
Spark's own functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators.countries import broadcast_if_small

SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48
SPACE = r"[\x20\x09-\x0D]+"
# Rows that are ordered together when each document is given its neighbour.
PART_ROWS = 2_000
MOST_BOUNDS = 256


def fingerprint(text: Column) -> Column:
    """The smallest shingle hashes of a text, ascending; none without words.

    Fewer words than a shingle has are one shingle.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    # One round of transform, so that the words are split once and not per use.
    return F.transform(F.array(words), _smallest)[0]


def _smallest(words: Column) -> Column:
    last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(
        F.xxhash64(F.slice(words, i, SHINGLE_WORDS)), 64 - HASH_BITS))
    return F.when(F.size(words) == 0, F.array().cast("array<long>")).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts or corpus parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles that both have; 1 for two empty texts."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise(
        (SIZE - 1) * float(1 << HASH_BITS) / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string, twelve hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")


def corpus_fingerprint(sketches: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """``(key, fingerprint)``: the fingerprints of each group merged.

    A hash is kept once per group before the groups are ranked, and each group
    is first cut down in many parts, so a large one is no single task.
    """
    hashes = sketches.select(key, F.explode(column).alias("hash")).distinct()
    for part in (F.pmod("hash", F.lit(256)), F.lit(0)):
        order = Window.partitionBy(key, "part").orderBy("hash")
        hashes = (hashes.withColumn("part", part).withColumn("place", F.row_number().over(order))
                  .where(F.col("place") <= SIZE).select(key, "hash"))
    return hashes.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias("fingerprint"))


def _part(docs: DataFrame) -> Column:
    """A number that never falls as ``doc_id`` grows, with about ``PART_ROWS`` rows each.

    Quantiles of the ids cut their range; each stretch is cut evenly again if
    the table is large.  Rows without ``doc_id`` come first.
    """
    rows = docs.agg(F.count("doc_id")).first()[0]
    parts = max(1, -(-rows // PART_ROWS))
    cuts = min(parts, MOST_BOUNDS)
    found = docs.agg(F.percentile_approx("doc_id", [i / cuts for i in range(cuts + 1)], 10_000)).first()[0] or [0, 0]
    bounds, evenly = sorted(set(found)), -(-parts // cuts)
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    below = F.size(F.filter(table, lambda b: b < F.col("doc_id")))
    low = F.try_element_at(table, F.greatest(below, F.lit(1))).cast("double")
    high = F.coalesce(F.try_element_at(table, below + 1).cast("double"), low)
    within = F.coalesce(F.try_divide(F.col("doc_id") - low, high - low), F.lit(0.0))
    step = F.least(F.greatest(F.floor(within * evenly), F.lit(0)), F.lit(evenly - 1))
    return F.coalesce(below * evenly + step, F.lit(-1)).cast("long")


def with_next_document(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, next_text)``: the text of the next lower ``doc_id``.

    After the lowest comes the highest.  Rows without ``doc_id`` follow the
    lowest; equal ids are ordered by text.  The table is cut by ranges of ids
    and each range gets a copy of the next one's first row, so that no task
    needs more than its range.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("part", _part(docs))
    around = Window.orderBy("part")
    heads = (docs.groupBy("part").agg(F.max("doc_id").alias("head"))
             .withColumn("goes_to", F.coalesce(F.lead("part").over(around), F.min("part").over(Window.partitionBy()))))
    heads = broadcast_if_small(heads.select(F.col("part").alias("head_part"), "head", "goes_to"))
    first = (docs.join(heads, (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head")))
             .groupBy("goes_to").agg(F.min("text").alias("text")))
    rows = docs.select("part", "doc_id", "text", F.lit(False).alias("copy")).union(
        first.select("goes_to", F.lit(None).cast("long"), "text", F.lit(True)))
    order = Window.partitionBy("part").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    return (rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("copy"))
            .select("doc_id", "text", "next_text"))


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last third replaced by the start of the text that follows."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and of edited copies, and how alike they are.

    ``near_edited`` compares a document with its edited copy, ``near_next`` with
    the next document.  A NULL text counts as empty.
    """
    pairs = with_next_document(spark.read.parquet(f"{data_dir}/documents.parquet"))
    own, other, changed = F.col("own"), F.col("other"), F.col("changed")
    return (pairs.withColumn("edited", edited(F.col("text"), F.col("next_text")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("own"),
                    fingerprint(F.col("edited")).alias("changed"), fingerprint(F.col("next_text")).alias("other"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
                    as_text(changed).alias("edited_fingerprint"), resemblance(own, changed).alias("near_edited"),
                    resemblance(own, other).alias("near_next")))
