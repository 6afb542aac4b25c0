"""File sources and sinks: JSON Lines, whole-file JSON, Parquet staging and XML.

These wrap Spark's own readers and writers; they add declared schemas, the
write modes the jobs need and schema merging on read-back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines, one record per line.  Pass a schema in production: inference
    costs a full extra pass and depends on the rows present."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


_CORRUPT = "_corrupt_record"
# An object put behind a line or document in one list shows whether that ends where its own object ends.
_LAST = ',{"_last":"1"}]'


def _stands_alone(text: Column) -> Column:
    """Whether a text is exactly one JSON object."""
    found = F.from_json(F.concat(F.lit("["), text, F.lit(_LAST)), "array<struct<_last:string>>")
    return F.coalesce((F.size(found) == 2) & found[0].isNotNull() & found[1]["_last"].isNotNull(), F.lit(False))


def scan_jsonl_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``(file_path, line, record)`` for every line of JSON Lines files.

    ``record`` is NULL for a line that isn't one JSON object with the schema's
    types, so the caller can report it.  Fields that a line lacks are NULL.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    typed = T.StructType([*schema.fields, T.StructField(_CORRUPT, T.StringType())])
    read = F.from_json("line", typed, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    # The record comes out of a generator, so each line is parsed once.
    found = lines.select("*", F.explode(F.array(read)).alias("read"))
    good = F.col("read")[_CORRUPT].isNull() & _stands_alone(F.col("line"))
    record = F.struct(*[F.col("read")[f.name].alias(f.name) for f in schema])
    return found.select("file_path", "line", F.when(good, record).alias("record"))


def scan_xml_elements(spark: SparkSession, paths: str | list[str], tag: str) -> DataFrame:
    """``(file_path, xml)`` for each ``tag`` element of XML files, unparsed.

    Files are cut before each opening tag, so one broken element costs no other
    one, and a large file is read by many tasks.  The opening tag must not stand in
    a comment or CDATA section.
    """
    parts = spark.read.option("lineSep", f"<{tag}").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("part"))
    # Before the first element comes the head of the file; longer tags begin alike.
    elements = parts.where(~F.col("part").rlike(r"^(\s*<|\s*$|[\w:.-])"))
    whole = F.concat(F.lit(f"<{tag}"), "part")
    closed = F.regexp_replace(whole, rf"(?s)^(.*</{tag}\s*>).*$", "$1")
    return elements.select("file_path", F.regexp_replace(closed, rf"(?s)^(<{tag}\b[^<>]*/>).*$", "$1").alias("xml"))


def scan_json_multiline(spark: SparkSession, path: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Whole-file JSON: an object is one row, a top-level array one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Stage a frame as Parquet; fails if the folder already exists."""
    df.write.mode("errorifexists").parquet(path)


def sink_parquet_append(df: DataFrame, path: str) -> None:
    """Append to a staging folder; the frame may carry extra columns."""
    df.write.mode("append").parquet(path)


def scan_parquet(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read staged Parquet, merging the schemas of all files so no column is hidden."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def scan_xml(spark: SparkSession, paths: str | list[str], row_tag: str,
             schema: T.StructType | None = None) -> DataFrame:
    """XML files, one row per ``row_tag`` element; attributes become ``_name`` fields."""
    reader = spark.read.option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(paths)


def scan_category_mapping_json(spark: SparkSession, path: str) -> DataFrame:
    """A mapping stored as one JSON object of key -> string or list of strings.

    The file is read as one text value and unnested with ``from_json`` into
    ``(amenity, categories_json)`` rows on the executors, the same shape as the
    mapping table, so the mapping never passes through the Spark driver.  A file
    that isn't one JSON object is an error, and so is a missing one.
    """
    # An empty file has no row, but must be an error too.
    documents = spark.read.text(path, wholetext=True).agg(F.collect_list("value").alias("all")).select(
        F.explode(F.when(F.size("all") == 0, F.array(F.lit(""))).otherwise(F.col("all"))).alias("value"))
    members = F.when(_stands_alone(F.col("value")), F.from_json("value", "map<string,variant>"))
    fault = F.raise_error(F.lit(f"not a JSON object: {path}")).cast("map<string,variant>")
    pairs = documents.select(F.explode(F.coalesce(members, fault)).alias("amenity", "v"))
    return pairs.select("amenity", F.to_json("v").alias("categories_json"))
