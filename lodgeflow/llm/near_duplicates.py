"""Near-duplicate documents by one-permutation MinHash.

Every document becomes its set of distinct word shingles.  One permutation
hashes each shingle into one of ``BANDS * ROWS`` bins and keeps the smallest
value per bin; an empty bin borrows from a bin that its own random sequence
finds first (optimal densification).  Bands of bins are buckets, and documents
that share a bucket are candidates.  Candidates are confirmed on the full sets.

First each member of a bucket is compared with one centre only, which joins most
of every large group at a cost that grows with its rows.  ``FIRST_BANDS`` bands
come before the others, so most members need no test in those.  Then all pairs
that share a bucket and are not yet connected are tested.  A pair is left out
only if it can't be similar enough: every set has a row of parity bits, and two
sets differ in at least as many shingles as their parities differ in bits.  No
bucket is capped.

Documents with equal sets are one node from the start; groups of exact copies
never make pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.batches import bound_batches
from lodgeflow.llm.shingles import mix, shingle_hashes, texts_words
from lodgeflow.operators.components import connected_components
from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.session import written

# With 60 bands of 8 bins, two documents of similarity 0.8 share no bucket with
# a chance of 2 in 100,000, and those of similarity 0.85 of 5 in a billion.
BANDS = 60
ROWS = 8
BINS = BANDS * ROWS
FIRST_BANDS = 6
# Members of a bucket that one task compares with as many others.
BLOCK_MEMBERS = 512
# Parity bits of a set, in words of 64.
PARITY_WORDS = 16
_PROBES = np.random.default_rng(5).integers(0, BINS, (BINS, 4096), dtype=np.int16)
_BAND_STEPS = np.random.default_rng(13).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified signature of a sorted, non-empty array of distinct hashes."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, first = np.unique(bins.astype(np.int64), return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[filled] = shingles[first]
    has = np.zeros(BINS, bool)
    has[filled] = True
    source = np.arange(BINS)
    empty, width, at = np.flatnonzero(~has), 8, 0
    while len(empty) and at < _PROBES.shape[1]:
        hit = has[_PROBES[empty, at:at + width]]
        found = hit.any(axis=1)
        source[empty[found]] = _PROBES[empty[found], at + hit[found].argmax(axis=1)]
        empty, at, width = empty[~found], at + width, width * 8
    source[empty] = filled[0]
    return values[source]


def node_of(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    spread = mix(shingles + np.uint64(len(shingles)))
    return int(mix(spread.sum(keepdims=True)).view(np.int64)[0])


def band_hashes(values: np.ndarray) -> np.ndarray:
    return mix((values.reshape(BANDS, ROWS) * _BAND_STEPS).sum(axis=1, dtype=np.uint64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITY_WORDS`` cells, whether an odd number of shingles falls into it."""
    cells = (shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    odd = np.bincount(cells, minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def document_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, node, buckets)`` per document.

    ``node`` is a 64-bit hash of the whole set, NULL without words.
    """
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, buckets = [], [], []
            for words in texts_words(batch.column(1).to_pylist()):
                found = np.unique(shingle_hashes(words, shingle_words))
                sizes.append(len(found))
                if not len(found):
                    nodes.append(None)
                    buckets.append(None)
                    continue
                nodes.append(node_of(found))
                buckets.append(band_hashes(signature(found)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(buckets, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "node", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        sketches, "doc_id long, text_hash long, n_shingles long, node long, buckets array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, shingles, n_shingles, parity)`` per document that has words."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, found = [], []
            size = 0
            for words in texts_words(batch.column(0).to_pylist()):
                one = np.unique(shingle_hashes(words, shingle_words))
                if len(one):
                    nodes.append(node_of(one))
                    found.append(one.view(np.int64))
                    size += len(one)
                if size > 1 << 20:
                    yield _set_batch(nodes, found)
                    nodes, found, size = [], [], 0
            yield _set_batch(nodes, found)

    return docs.select("text").mapInArrow(sets, "node long, shingles array<long>, n_shingles long, parity array<long>")


def _set_batch(nodes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(found, pa.list_(pa.int64())),
         pa.array([len(one) for one in found], pa.int64()),
         pa.array([parity(one.view(np.uint64)) for one in found], pa.list_(pa.int64()))],
        names=["node", "shingles", "n_shingles", "parity"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when ``100 * shared >= percent * all`` of their
    distinct shingles.  ``component_id`` is the smallest ``doc_id`` reachable
    over links and ``kept`` marks the document that bears it.  A text with fewer
    words than a shingle is one shingle; a NULL text or one without words is
    linked with nothing.  A row without ``doc_id`` can link others, and is kept
    only if its whole component lacks ids.  Rows that repeat a ``doc_id`` stand
    or fall together.  Other columns are ignored.
    """
    nodes = _documents_components(docs, shingle_words, percent)
    first = nodes.where(F.col("node").isNotNull()).groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return nodes.join(first, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each component.

    Links are those of ``near_duplicates``.  The row with the smallest ``doc_id``
    stays, one without it only if the whole component lacks ids.  Rows are told
    apart by ``doc_id`` and text, so other texts under the same or no ``doc_id``
    are judged by themselves, and of equal rows one stays.  Rows without words
    all stay.
    """
    choice = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = written(_documents_components(docs, shingle_words, percent).where(F.col("node").isNotNull())
                   .groupBy("component", "doc_id", "text_hash").count(), "grouped-rows")
    first = rows.groupBy("component").agg(F.min(choice).alias("first"))
    chosen = choice.eqNullSafe(F.col("first"))
    judged = written(rows.join(first, "component").where(~chosen | (F.col("count") > 1))
                     .select(F.col("doc_id").alias("judged_id"), F.col("text_hash").alias("judged_hash"),
                             chosen.alias("chosen")), "judged-rows")
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("judged_id"))
            & (F.xxhash64("text") == F.col("judged_hash")))
    alone = docs.join(broadcast_if_small(judged), same, "left_anti")
    repeated = docs.join(broadcast_if_small(judged.where("chosen")), same, "left_semi")
    return alone.union(repeated.groupBy("doc_id", F.xxhash64("text"))
                       .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))


def _documents_components(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The sketch of every document with its ``component``, NULL without words."""
    bound_batches(docs.sparkSession)
    sketches = written(document_sketches(docs, shingle_words), "sketches")
    buckets = _shared_buckets(sketches)
    sets = _sets_of(docs, sketches, buckets.select("node").distinct(), shingle_words)
    return _members(sketches, _linked_components(buckets, sets, percent))


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """``(bucket, band, node)`` of the buckets that hold more than one distinct set."""
    distinct = sketches.where(F.col("node").isNotNull()).dropDuplicates(["node"])
    rows = distinct.select("node", F.posexplode("buckets").alias("band", "bucket")).select(
        "node", "band", F.xxhash64("band", "bucket").alias("bucket"))
    shared = (rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("bucket"))
    return written(rows.join(shared, "bucket"), "buckets")


def _sets_of(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle sets of the given nodes, each from one document that has it."""
    ids = written(sketches.join(nodes, "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("wanted")), "candidates")
    wanted = broadcast_if_small(ids.select("wanted").distinct())
    texts = docs.join(wanted, docs["doc_id"].cast("long").eqNullSafe(wanted["wanted"]), "left_semi")
    return written(shingle_sets(texts, shingle_words)
                   .join(ids.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")


def _linked_components(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of all nodes that have a confirmed link."""
    spark = buckets.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    components = spark.createDataFrame([], "node long, component long")
    for candidates in (lambda: _star_pairs(buckets.where(F.col("band") < FIRST_BANDS), components, 0),
                       lambda: _star_pairs(buckets, components, 1),
                       lambda: _open_pairs(buckets, components, sets, percent)):
        found = written(_confirmed(written(candidates(), "pairs"), sets, percent), "links")
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(links)
    return components


def _members(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``nodes`` with each node's component, which is the node itself without a link."""
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _star_pairs(buckets: DataFrame, components: DataFrame, turn: int) -> DataFrame:
    """Pairs of each member with its bucket's centre, where they are not yet connected.

    The centre is the smallest node after an exclusive or with a salt, which
    orders the members anew for every bucket and turn and can be undone.
    """
    members = _members(buckets, components)
    salted = F.col("node").bitwiseXOR(F.xxhash64("bucket", F.lit(turn)))
    centres = (members.groupBy("bucket")
               .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                    F.min(salted).alias("salted"), F.min_by("component", salted).alias("centre_component"))
               .where("low < high")
               .select("bucket", "centre_component",
                       F.col("salted").bitwiseXOR(F.xxhash64("bucket", F.lit(turn))).alias("centre")))
    return (members.join(centres, "bucket").where("component != centre_component")
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
            .distinct())


def _open_pairs(buckets: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a bucket, are not yet connected and may be similar enough.

    One side of every such pair is outside the bucket's largest component.  So
    these few members meet all members, block by block.
    """
    members = _members(buckets, components)
    mixed = (members.groupBy("bucket", "component").count()
             .groupBy("bucket").agg(F.sum("count").alias("all"), F.max(F.struct("count", "component")).alias("main"))
             .where(F.col("all") > F.col("main.count"))
             .select("bucket", F.col("main.component").alias("main"),
                     F.ceil((F.col("all") - F.col("main.count")) / BLOCK_MEMBERS).alias("few_blocks"),
                     F.ceil(F.col("all") / BLOCK_MEMBERS).alias("all_blocks")))
    members = written(members.join(mixed, "bucket").drop("band"), "open-buckets")
    marks = sets.select("node", "n_shingles", "parity")

    def block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    few = (members.where("component != main").join(marks, "node")
           .withColumn("few_block", block("few_blocks")).withColumn("all_block", each("all_blocks")))
    others = (members.join(marks, "node")
              .withColumn("all_block", block("all_blocks")).withColumn("few_block", each("few_blocks"))
              .select("bucket", "few_block", "all_block", F.col("node").alias("other"),
                      F.col("component").alias("other_component"), F.col("n_shingles").alias("other_shingles"),
                      F.col("parity").alias("other_parity")))
    differing = F.abs(F.col("n_shingles") - F.col("other_shingles"))
    bits = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i]))
                for i in range(PARITY_WORDS)), F.lit(0))
    # Sets of n shingles together that differ in d share (n - d) / 2 of (n + d) / 2.
    possible = ((100 + percent) * F.greatest(differing, bits.cast("long"))
                <= (100 - percent) * (F.col("n_shingles") + F.col("other_shingles")))
    return (few.join(others, ["bucket", "few_block", "all_block"])
            .where((F.col("component") != F.col("other_component"))
                   & ((F.col("other_component") == F.col("main")) | (F.col("node") < F.col("other"))) & possible)
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    sizes = F.size("left") + F.size("right")
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (sizes - shared)).select("a", "b"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity from 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85)
