"""Prepare a text corpus for training: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and returns documents; the last returns packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.language import UNDETERMINED, identified, learned_field
from lodgeflow.llm.mixing import complete_targets, numbered_sources, sized_documents, taken_words
from lodgeflow.llm.near_duplicates import one_of_each
from lodgeflow.llm.packing import packed_documents
from lodgeflow.llm.secret_scan import redacted, with_secret_spans
from lodgeflow.llm.tokens import broadcast_tokenizer, default_tokenizer
from lodgeflow.operators.countries import broadcast_if_small
from lodgeflow.session import written

# What the stages read.  All other columns of the documents are carried through.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Sources weigh in by their size to this power, so small ones gain.
SOURCE_POWER = 0.8


def carrying_other_columns(stage: Stage) -> Stage:
    """Let a stage see the columns it doesn't read under names that no operator uses."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in DOCUMENT_COLUMNS else f"carried_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)

    return run_stage


@carrying_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be found.

    If no labelled rows tell languages apart, only texts without letters are dropped.
    """
    field = learned_field(docs)
    if not field.value.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identified(docs, field).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


@carrying_other_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: five-word shingles, similarity from 0.8."""
    return one_of_each(docs)


@carrying_other_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts by a mark; NULL texts become empty."""
    text = redacted(F.coalesce("text", F.lit("")), F.col("secret_spans")).alias("text")
    found = with_secret_spans(docs).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@carrying_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources; each document appears once at least.

    Documents are told apart by ``doc_id`` and text, either of which may be NULL;
    equal rows are repeated alike.
    """
    key = F.xxhash64("doc_id", "text")
    sized = written(sized_documents(docs.withColumn("doc_id", key)), "sizes")
    sources = written(complete_targets(numbered_sources(sized), SOURCE_POWER), "sources")
    again = (taken_words(sized, sources).where("size > 0").groupBy(F.col("doc_id").alias("taken_id"))
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 1"))
    again = broadcast_if_small(written(again, "copies"))
    copies = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return (docs.join(again, key == F.col("taken_id"), "left")
            .select(*docs.columns, copies.alias("copy")).drop("copy"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 1024 tokens; columns other than text and id go."""
    return packed_documents(docs, broadcast_tokenizer(spark, default_tokenizer()))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
