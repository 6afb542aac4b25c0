"""Mixing sources to target weights by a low-discrepancy schedule.

Each source is a stream of its documents in shuffled order, repeated as often
as its target needs, and cut into blocks of equally many words.  The schedule
is a row of slots.  Slot i takes the fractional part of i times the golden
ratio, looks up which source's stretch of the summed weights it falls into, and
gets that source's next block.  Such points are spread evenly at every length,
so each stretch of the mix is close to the target weights.  The last block of a
source ends where its target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.running import with_running_total
from lodgeflow.session import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 4096
MOST_REPEATS = 3
GOLDEN = 0.6180339887498949
# Parts a source's documents are summed in, slots of one part, and cells of the
# table that finds a point's source.
STREAM_PARTS = 1024
SLOTS_PER_PART = 1 << 16
CELLS = 4096


def sized_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words of each text, 0 for NULL."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("long").alias("size"))


def numbered_sources(sized: DataFrame) -> DataFrame:
    """``(source, number, source_size)``, from 0 in order of code points, NULL last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(order) - 1))


def shared_targets(sources: DataFrame, weight: Column) -> DataFrame:
    """Add ``target``: all words shared by weight, at most ``MOST_REPEATS`` times a source's own.

    What a source can't take is shared by the others.  Ordered by the share at
    which they fill up, the first sources are full and the rest get one common
    rate per weight.
    """
    everything = Window.partitionBy()
    order = everything.orderBy("fills_at", "number")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * MOST_REPEATS
    rated = (sources.withColumn("weight", weight.cast("double")).withColumn("fills_at", most / F.col("weight"))
             .withColumn("open", F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(
                 order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("rate", F.col("open") / F.sum("weight").over(rest)))
    rate = F.min(F.when(F.col("rate") <= F.col("fills_at"), F.struct("fills_at", "number", "rate"))).over(everything)
    return (rated.withColumn("common", rate["rate"])
            .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("common")))
            .select("source", "number", "source_size", "target"))


def complete_targets(sources: DataFrame, power: float) -> DataFrame:
    """Add ``target``: weights are sizes to the ``power``, and no source loses a word.

    The mix is as large as it must be for that; sources are repeated at most
    ``MOST_REPEATS`` times.
    """
    largest = F.max("source_size").over(Window.partitionBy())
    return sources.withColumn("target", F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(
        F.col("source_size") * float(MOST_REPEATS),
        largest * F.pow(F.col("source_size") / largest, F.lit(power)))))


def slots(sources: DataFrame) -> DataFrame:
    """``(number, block, slot)``: where each block of each source stands in the mix."""
    blocks = F.ceil(F.floor("target") / BLOCK_WORDS)
    wanted = sources.select("number", "target", blocks.alias("blocks")).where("blocks > 0")
    high = F.sum("target").over(Window.orderBy("number")) / F.sum("target").over(Window.partitionBy())
    stretches = (wanted.withColumn("high", high)
                 .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
                 .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS),
                                                          F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))))))
    count = wanted.agg(F.sum("blocks")).first()[0] or 0
    points = (sources.sparkSession.range(count).withColumn("point", F.col("id") * GOLDEN % 1)
              .withColumn("cell", F.floor(F.col("point") * CELLS))
              .withColumn("part", F.floor(F.col("id") / SLOTS_PER_PART)))
    dealt = points.join(stretches, "cell").where("low <= point AND point < high").select("number", "part", "id", "blocks")
    ranked = written(with_running_total(dealt, "number", "part", ["id"], F.lit(1), "block"), "slots")
    # The points of a source may fall a few short of its blocks; these come last.
    got = ranked.groupBy("number").count()
    missing = (wanted.join(got, "number", "left").withColumn("count", F.coalesce("count", F.lit(0)))
               .where("count < blocks")
               .select("number", F.explode(F.sequence(F.col("count"), F.col("blocks") - 1)).alias("block")))
    return ranked.where("block < blocks").select("number", "block", F.col("id").alias("slot")).union(
        missing.select("number", "block", F.col("block") + count))


def mixed_pieces(sized: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents in their streams, and the pieces of them that make the mix.

    The first frame is ``(doc_id, number, size, start)`` with ``start`` the words
    before the document in its source's stream.  The second is ``(number, start,
    repeat, slot, first_word, words)``.
    """
    key = F.xxhash64("doc_id", F.lit(17))
    stream = written(with_running_total(
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("doc_id", "number", "size", "source_size", "target", key.alias("key"),
                F.pmod(F.shiftrightunsigned(key, 20), F.lit(STREAM_PARTS)).alias("part")),
        "number", "part", ["key", "doc_id", "size"], F.col("size"), "start"), "streams")
    ends = F.floor("target")
    repeats = stream.where("size > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("repeat")).withColumn(
        "low", F.col("start") + F.col("repeat") * F.col("source_size")).withColumn(
        "high", F.least(F.col("low") + F.col("size"), ends)).where("low < high")
    cut = repeats.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("low") / BLOCK_WORDS), F.floor((F.col("high") - 1) / BLOCK_WORDS))))
    begin = F.greatest("low", F.col("block") * BLOCK_WORDS)
    pieces = cut.join(slots(sources), ["number", "block"]).select(
        "number", "start", "repeat", "slot", (begin - F.col("low")).alias("first_word"),
        (F.least("high", (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("words"))
    return stream, pieces


def taken_words(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, slots)`` for every document.

    ``taken`` counts a document's words in the mix, repeats included, and ``slots``
    lists in order where in the mix the blocks stand that hold them.  A NULL
    source is a source; a NULL or repeated ``doc_id`` is a document like any
    other; texts without words are never taken.
    """
    stream, pieces = mixed_pieces(sized, sources)
    taken = pieces.groupBy("number", "start").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_set("slot")).alias("slots"))
    none = F.array().cast("array<long>")
    found = stream.where("size > 0").join(taken, ["number", "start"], "left").withColumn(
        "taken", F.coalesce("taken", F.lit(0))).withColumn("slots", F.coalesce("slots", none))
    columns = ["doc_id", "size", "source_size", "target", "taken", "slots"]
    return found.select(*columns).union(
        stream.where("size = 0").withColumn("taken", F.lit(0).cast("long")).withColumn("slots", none).select(*columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix ``documents`` so that its sources weigh 1, 2, 3, 1, 2, 3, ... in order."""
    sized = written(sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet")), "sizes")
    sources = written(shared_targets(numbered_sources(sized), F.col("number") % 3 + 1), "sources")
    return taken_words(sized, sources)
