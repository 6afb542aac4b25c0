"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Every row is a leaf.  Per source, the hashes of three neighbours at a time make
one hash of the next level, until one is left (the subroot); the subroots make
the root in the same way.  Whoever has the root can check any single row with
the few hashes beside its path.

Leaves are kept in aligned blocks of ``BLOCK_NODES``.  A block holds a level as
one string of hashes side by side, so a node is a substring of fixed width and a
run of three is three widths.  All levels of a block come from its first by
Spark's string functions.  The blocks' top hashes are the leaves of the next
round, so each round shrinks the table by ``BLOCK_NODES``, and the siblings of a
path are the substrings beside it, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.running import with_running_total
from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.session import written

FANOUT = 3
BLOCK_LEVELS = 4
BLOCK_NODES = FANOUT ** BLOCK_LEVELS
HASH_CHARS = 64
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before:string,after:string>>"


def leaf_hash(text: str = "text") -> Column:
    """The hash of a row's columns; ``text`` names the column that holds its text.

    A value is written as its number of UTF-8 bytes, a colon and itself, NULL as ``-``.
    """
    values = [F.col(text if name == "text" else name).cast("string") for name in COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def numbered_nodes(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``position`` within each ``tree`` from 0, in ascending ``order``, and ``n_nodes`` of the tree.

    ``rows`` must be stable when read again.  A tree that holds most rows is
    numbered by as many tasks as it has range partitions.
    """
    parts = written(rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()), "ordered-nodes")
    counts = broadcast_if_small(parts.groupBy(tree).agg(F.count("*").alias("n_nodes")))
    return with_running_total(parts, tree, "part", order, F.lit(1), "position").drop("part").join(counts, tree)


def _parents(level: Column) -> Column:
    """The next level of a block: the hash of each run of ``FANOUT`` nodes."""
    width = FANOUT * HASH_CHARS
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "")


def _beside(level: Column, nth: Column) -> Column:
    """The hashes before and after a block's ``nth`` node within its run."""
    place = nth % FANOUT
    before = F.substring(level, (nth - place) * HASH_CHARS + 1, place * HASH_CHARS)
    after = F.substring(level, (nth + 1) * HASH_CHARS + 1, (FANOUT - 1 - place) * HASH_CHARS)
    return F.struct(before.alias("before"), after.alias("after"))


def with_paths(nodes: DataFrame, most_nodes: int) -> DataFrame:
    """Add ``top``, the last hash of each node's tree, and ``path``, the hashes beside the way to it.

    ``nodes`` has the columns ``tree, position, n_nodes, node`` and any others;
    ``most_nodes`` is the largest ``n_nodes``.  A path has a step for each level,
    with the siblings before and after.
    """
    others = [c for c in nodes.columns if c not in ("tree", "n_nodes", "position")]
    blocks = (nodes.groupBy("tree", "n_nodes", F.floor(F.col("position") / BLOCK_NODES).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("position", *others))).alias("members"))
              .withColumn("level0", F.array_join("members.node", "")))
    # A tree of several blocks needs all levels of each; a single one stops at one node.
    more = F.col("n_nodes") > BLOCK_NODES
    for i in range(BLOCK_LEVELS):
        level = F.col(f"level{i}")
        blocks = blocks.withColumn(f"level{i + 1}", F.when(more | (F.length(level) > HASH_CHARS), _parents(level)))
    blocks = blocks.withColumn("block_top", F.coalesce(*[f"level{i}" for i in range(BLOCK_LEVELS, -1, -1)]))
    if most_nodes > BLOCK_NODES:
        blocks = written(blocks, "hash-blocks")
        tops = with_paths(blocks.select("tree", F.col("block").alias("position"), F.col("block_top").alias("node"),
                                        F.ceil(F.col("n_nodes") / BLOCK_NODES).alias("n_nodes")),
                          -(-most_nodes // BLOCK_NODES))
        blocks = blocks.join(tops.select("tree", F.col("position").alias("block"), "top", F.col("path").alias("rest")),
                             ["tree", "block"])
    else:
        blocks = blocks.withColumn("top", F.col("block_top")).withColumn("rest", F.array().cast(_STEPS))
    nth = (F.col("member.position") % BLOCK_NODES).cast("int")
    steps = [F.when(F.col(f"level{i + 1}").isNotNull(), _beside(F.col(f"level{i}"), F.floor(nth / FANOUT ** i).cast("int")))
             for i in range(BLOCK_LEVELS)]
    return (blocks.withColumn("member", F.explode("members"))
            .select("tree", "n_nodes", "member.*", "top",
                    F.concat(F.filter(F.array(*steps), lambda step: step.isNotNull()), "rest").alias("path")))


def folded(node: Column, path: Column) -> Column:
    """The hash at the end of a path that starts at ``node``."""
    return F.aggregate(path, node, lambda seen, step: F.sha2(F.concat(step["before"], seen, step["after"]), 256))


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of ``docs``.

    ``proof_sha256`` is the hash of all hashes beside the row's path.  ``received``
    names a column with each text as it arrived: ``folded_root`` starts from its
    leaf, and ``verified`` tells if that gives the root.  A NULL source is a
    source of its own and comes first.  Rows without ``doc_id`` come first in
    their source, and rows that share one are ordered by their leaves; equal rows
    are leaves side by side.  An empty table gives no rows; other columns are
    ignored.
    """
    leaves = written(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_hash().alias("node"), leaf_hash(received).alias("received"),
        F.monotonically_increasing_id().alias("row")), "leaves")
    numbered = written(numbered_nodes(leaves, "tree", ["doc_id", "node", "received", "row"]).drop("row"), "numbered-leaves")
    rows = with_paths(numbered, _most_nodes(numbered))
    subroots = written(rows.where("position = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node")), "subroots")
    sources = written(numbered_nodes(subroots, "tree", ["source"]), "numbered-subroots")
    sources = with_paths(sources, _most_nodes(sources)).select(
        F.col("source").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    path = F.concat("path", "rest")
    beside = F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
    return (rows.join(broadcast_if_small(sources), "tree")
            .select("doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root",
                    F.sha2(beside, 256).alias("proof_sha256"), folded(F.col("received"), path).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def _most_nodes(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n_nodes")).first()[0] or 0
