"""Listing feed jobs: clean load, validation and quarantine, current state,
version history, price changes, arrival delays and price statistics.

Every job parses each line once with the declared all-text schema.  Per-key
"latest" choices are single ``max_by`` aggregations (partial aggregation keeps
one candidate per key per task), and previous/next versions use the
time-bucketed neighbour operator, so a property with a very long history does
not end up in a single task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.ids import property_key, trim_ws
from lodgeflow.functions.listing import (CURRENCY_PATTERN, clean_currency, day_first_timestamp, decimal_text,
                                         is_object, listing_columns, parse_record, plain_decimal)
from lodgeflow.operators.countries import join_country_code
from lodgeflow.operators.ordering import day_bucket, latest_per_key, with_previous
from lodgeflow.session import fresh_dir
from lodgeflow.sources.feeds import DataFolder
from lodgeflow.tables.catalog import (append_table, drop_external_table, read_table,
                                      recreate_table, save_table)
from lodgeflow.tables.snapshots import commit_snapshot, current_state, is_merged

# Marks a value that was missing from the input (quote, space, quote).
MISSING = "' '"

CLEAN_TABLE_DDL = ("listing_source_site int, property_modified_date string, star_rating string, "
                   "currency string, usd_price string, chain_and_brand struct<brand_id:string,"
                   "chain_id:string,brand_name:string,chain_name:string>, country_code string")
CLEAN_COLUMNS = ["listing_source_site", "property_modified_date", "star_rating", "currency",
                 "usd_price", "chain_and_brand", "country_code"]
LINE_QUARANTINE_DDL = ("source_file string, line_no bigint, received_at timestamp_ntz, "
                       "line string, reason string")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The delivery columns plus ``rec``, the line parsed with the declared schema.

    The record comes out of a generator: filters on its fields stay above it, so
    the optimizer can't copy the parsing into each of them.
    """
    return lines.select("source_file", "line_no", "received_at", "line",
                        F.explode(F.array(parse_record(F.col("line")))).alias("rec"))


def listing_objects(lines: DataFrame) -> DataFrame:
    """Lines that parse as one JSON object, with the parsed record ``rec``."""
    p = parsed_lines(lines)
    return p.where(is_object(F.col("rec")))


def _with_sentinel(raw: Column, converted: Column) -> Column:
    """``MISSING`` for a missing input, else the converted value (NULL if unparseable)."""
    return F.when(raw.isNull(), F.lit(MISSING)).otherwise(converted)


def clean_listing_rows(objects: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Listing rows with the missing-value sentinel, typed casts and standard country codes."""
    rec = F.col("rec")
    updated = rec["lastUpdated"]
    price = rec["referencePrice"]["value"]
    cb = rec["chainAndBrand"]

    def labelled(label: str, raw: Column, converted: Column) -> Column:
        return F.concat(F.lit(f'"{label}": '), _with_sentinel(raw, converted))

    rows = objects.select(
        rec["propertyId"]["expedia"].try_cast("int").alias("listing_source_site"),
        _with_sentinel(updated, day_first_timestamp(updated).cast("string")).alias("property_modified_date"),
        _with_sentinel(rec["starRating"], rec["starRating"]).alias("star_rating"),
        _with_sentinel(rec["referencePrice"]["currency"],
                       rec["referencePrice"]["currency"]).alias("currency"),
        _with_sentinel(price, decimal_text(price.try_cast("double"))).alias("usd_price"),
        F.struct(
            labelled("brand_id", cb["brandId"], cb["brandId"].try_cast("int").cast("string"))
            .alias("brand_id"),
            labelled("chain_id", cb["chainId"], cb["chainId"].try_cast("int").cast("string"))
            .alias("chain_id"),
            labelled("brand_name", cb["brandName"], cb["brandName"]).alias("brand_name"),
            labelled("chain_name", cb["chainName"], cb["chainName"]).alias("chain_name"),
        ).alias("chain_and_brand"),
        rec["country"].alias("country"),
    )
    return join_country_code(rows, country_codes).select(*CLEAN_COLUMNS)


def listing_clean_load(spark: SparkSession, data_dir: str,
                       table: str = "listing_clean",
                       quarantine: str = "listing_unparseable") -> DataFrame:
    """Parse, clean and load the listing feed; unparseable lines go to quarantine.

    The parsed lines are persisted so the feed is scanned and parsed once for
    both writes.
    """
    d = DataFolder(spark, data_dir)
    parsed = parsed_lines(d.listings()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(~is_object(F.col("rec"))).select(
            "source_file", "line_no", "received_at", "line", F.lit("unparseable").alias("reason"))
        recreate_table(spark, quarantine, LINE_QUARANTINE_DDL, fresh_dir(spark, quarantine))
        append_table(spark, bad, quarantine)
        recreate_table(spark, table, CLEAN_TABLE_DDL, fresh_dir(spark, table), ["country_code"])
        rows = clean_listing_rows(parsed.where(is_object(F.col("rec"))), d.country_codes())
        append_table(spark, rows, table, ["country_code"])
    finally:
        parsed.unpersist()
    return read_table(spark, table).select(*CLEAN_COLUMNS)


def quarantine_reason(rec: Column) -> Column:
    """The first failing check of a listing line, NULL when it passes all."""
    raw_id = rec["propertyId"]["expedia"]
    price = rec["referencePrice"]["value"]
    return (F.when(~is_object(rec), F.lit("unparseable"))
            .when(raw_id.isNull(), F.lit("missing_id"))
            .when(property_key(raw_id).isNull(), F.lit("invalid_id"))
            .when(day_first_timestamp(rec["lastUpdated"]).isNull(), F.lit("bad_date"))
            .when(plain_decimal(price).isNull(), F.lit("bad_price"))
            .when(~F.coalesce(rec["referencePrice"]["currency"].rlike(CURRENCY_PATTERN),
                              F.lit(False)), F.lit("bad_currency")))


def listing_quarantine(spark: SparkSession, data_dir: str,
                       clean: str = "listing_valid", quarantine: str = "listing_rejected"
                       ) -> DataFrame:
    """Route every line to the clean table (parsed) or to quarantine (raw text and
    reason); returns the quarantined lines."""
    d = DataFolder(spark, data_dir)
    checked = (parsed_lines(d.listings())
               .withColumn("reason", quarantine_reason(F.col("rec")))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        good = checked.where(F.col("reason").isNull()).select(
            "source_file", "line_no", "received_at", *[c.alias(n) for n, c in
                                                       listing_columns(F.col("rec")).items()])
        save_table(spark, good, clean, fresh_dir(spark, clean))
        recreate_table(spark, quarantine, LINE_QUARANTINE_DDL, fresh_dir(spark, quarantine))
        append_table(spark, checked.where(F.col("reason").isNotNull()), quarantine)
    finally:
        checked.unpersist()
    return read_table(spark, quarantine).select("source_file", "line_no", "received_at", "reason")


def valid_versions(lines: DataFrame) -> DataFrame:
    """Lines that parse, with an all-digit id and a day-first update time."""
    objs = listing_objects(lines)
    cols = listing_columns(F.col("rec"))
    out = objs.select("source_file", "line_no", "received_at",
                      *[c.alias(n) for n, c in cols.items()])
    return out.where(F.col("property_key").isNotNull() & F.col("updated_at").isNotNull())


VERSION_ORDER = ["updated_at", "received_at", "source_file", "line_no"]
_CURRENT_VALUES = ["updated_at", "received_at", "star_rating", "currency", "price",
                   "chain_name", "country", "source_file", "line_no"]
CURRENT_LISTING_SCHEMA = T.StructType([
    T.StructField("property_key", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("star_rating", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("chain_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("versions", T.LongType()),
])


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per property_key: its newest version and how many versions it has."""
    return latest_per_key(versions, ["property_key"], [F.col(c) for c in VERSION_ORDER],
                          _CURRENT_VALUES, count_as="versions")


def merge_latest(spark: SparkSession, table: str, root: str, batch_lines: DataFrame,
                 batch_id: str) -> DataFrame:
    """Upsert a batch of listing lines into the current-state table.

    A batch that was merged before changes nothing.  A key's row is replaced
    only when the incoming version wins the version order, so late or older
    lines never overwrite newer ones, and the version counts add up.
    """
    if is_merged(spark, table, batch_id):
        return spark.table(table)
    incoming = latest_versions(valid_versions(batch_lines))
    current = current_state(spark, table, CURRENT_LISTING_SCHEMA)
    both = current.unionByName(incoming)
    merged = (both.groupBy("property_key")
              .agg(F.max_by(F.struct(*_CURRENT_VALUES),
                            F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("v"),
                   F.sum("versions").alias("versions"))
              .select("property_key", "v.*", "versions"))
    return commit_snapshot(spark, table, root, merged, batch_id)


def arrival_batches(lines: DataFrame) -> list[DataFrame]:
    """The feed cut by arrival year into three consecutive batches (before 2024,
    2024, after 2024) that together hold every line once."""
    year = F.year("received_at")
    return [lines.where(year < 2024), lines.where(year == 2024), lines.where(year > 2024)]


def listing_latest_upsert(spark: SparkSession, data_dir: str,
                          table: str = "listing_current") -> DataFrame:
    """Merge the feed into the current-state table in arrival batches, then re-run
    the last batch (which changes nothing); returns the table."""
    lines = DataFolder(spark, data_dir).listings()
    root = fresh_dir(spark, table)
    drop_external_table(spark, table)
    batches = arrival_batches(lines)
    for i, batch in [*enumerate(batches), (len(batches) - 1, batches[-1])]:
        merge_latest(spark, table, root, batch, f"arrivals-{i}")
    return spark.table(table).select("property_key", "updated_at", "received_at", "star_rating",
                                     "currency", "price", "chain_name", "country", "versions")


HISTORY_SCHEMA = T.StructType([
    T.StructField("property_key", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("star_rating", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])
_HISTORY_VALUES = ["received_at", "source_file", "line_no", "price", "star_rating", "currency"]


def _one_version_per_start(versions: DataFrame) -> DataFrame:
    """Per (property_key, valid_from) the version received last."""
    v = versions.withColumnRenamed("updated_at", "valid_from")
    return latest_per_key(v, ["property_key", "valid_from"],
                          [F.col(c) for c in ["received_at", "source_file", "line_no"]],
                          _HISTORY_VALUES)


def _close_intervals(versions: DataFrame) -> DataFrame:
    nxt = with_previous(versions, ["property_key"], [F.col("valid_from")], ["valid_from"],
                        day_bucket(F.col("valid_from")), prefix="next_", reverse=True)
    return nxt.withColumnRenamed("next_valid_from", "valid_to")


def merge_history(spark: SparkSession, table: str, root: str, batch_lines: DataFrame) -> DataFrame:
    """Apply a batch to the validity-interval history.

    Only keys present in the batch are rebuilt: their stored versions and the
    new ones are de-duplicated per start time and re-chained, so a late
    version splits the interval it falls into.  Other keys are carried over.
    Applying lines again changes nothing, however they are cut into batches.
    """
    incoming = _one_version_per_start(valid_versions(batch_lines))
    current = current_state(spark, table, HISTORY_SCHEMA)
    touched = incoming.select("property_key").distinct()
    kept = current.join(touched, "property_key", "left_anti")
    redo = (current.join(touched, "property_key", "left_semi").drop("valid_to")
            .unionByName(incoming))
    redo = _close_intervals(_one_version_per_start(
        redo.withColumnRenamed("valid_from", "updated_at")))
    state = kept.unionByName(redo.select(*HISTORY_SCHEMA.fieldNames()))
    return commit_snapshot(spark, table, root, state)


def listing_history_scd2(spark: SparkSession, data_dir: str,
                         table: str = "listing_history") -> DataFrame:
    """Build the history incrementally over arrival batches; returns the history."""
    lines = DataFolder(spark, data_dir).listings()
    root = fresh_dir(spark, table)
    drop_external_table(spark, table)
    for batch in arrival_batches(lines):
        merge_history(spark, table, root, batch)
    return (spark.table(table)
            .select("property_key", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    "price", "star_rating", "currency"))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version whose price differs from the key's previous version."""
    v = valid_versions(DataFolder(spark, data_dir).listings()).where(F.col("price").isNotNull())
    v = v.withColumn("currency", F.upper(trim_ws(F.col("currency"))))
    one = latest_per_key(v, ["property_key", "updated_at"],
                         [F.col(c) for c in ["received_at", "source_file", "line_no"]],
                         ["price", "currency"])
    prev = with_previous(one, ["property_key"], [F.col("updated_at")], ["price", "currency"],
                         day_bucket(F.col("updated_at")))
    changed = prev.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price")))
    ratio = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1)
    return changed.select("property_key", "updated_at",
                          F.col("prev_price").alias("previous_price"), "price",
                          F.col("prev_currency").alias("previous_currency"), "currency",
                          ratio.alias("change_ratio"))


def listing_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: lines, lines more than 30 days late, and the largest delay."""
    return late_arrivals_of(DataFolder(spark, data_dir).listings())


def late_arrivals_of(lines: DataFrame) -> DataFrame:
    """Per arrival date: counted lines, lines more than 30 days late, largest delay in hours."""
    objs = listing_objects(lines)
    t = objs.select("received_at",
                    day_first_timestamp(F.col("rec")["lastUpdated"]).alias("updated_at"))
    t = t.where(F.col("updated_at").isNotNull())
    delay_us = F.expr("timestampdiff(MICROSECOND, updated_at, received_at)")
    late = delay_us > F.lit(30 * 86_400 * 1_000_000)
    return (t.groupBy(F.col("received_at").cast("date").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.max(delay_us / 3.6e9).alias("max_delay_hours")))


def _observations(lines: DataFrame) -> DataFrame:
    objs = listing_objects(lines)
    rec = F.col("rec")
    return objs.select(
        clean_currency(rec["referencePrice"]["currency"]).alias("currency"),
        plain_decimal(trim_ws(rec["starRating"])).alias("stars"),
        plain_decimal(rec["referencePrice"]["value"]).alias("price"),
        trim_ws(rec["propertyId"]["expedia"]).alias("pid"))


def price_by_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing price statistics per currency and star rating."""
    obs = _observations(DataFolder(spark, data_dir).listings())
    obs = obs.where(F.col("currency").isNotNull() & F.col("stars").isNotNull()
                    & F.col("price").isNotNull())
    return (obs.groupBy("currency", "stars")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("pid").alias("properties"),
                 F.avg("price").alias("avg_price"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


def listing_price_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of prices per currency.

    ``percentile_approx`` merges fixed-size quantile sketches, so the work per
    currency stays bounded however skewed the currencies are.
    """
    obs = _observations(DataFolder(spark, data_dir).listings())
    obs = obs.where(F.col("currency").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (obs.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def chain_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: lines, properties, brands and countries in the listing feed."""
    objs = listing_objects(DataFolder(spark, data_dir).listings())
    rec = F.col("rec")
    rows = objs.select(rec["chainAndBrand"]["chainName"].alias("chain_name"),
                       trim_ws(rec["propertyId"]["expedia"]).alias("pid"),
                       rec["chainAndBrand"]["brandName"].alias("brand"),
                       rec["country"].alias("country"))
    return (rows.where(F.col("chain_name").isNotNull())
            .groupBy("chain_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("pid").alias("properties"),
                 F.array_sort(F.collect_set("brand")).alias("brands"),
                 F.count_distinct("country").alias("countries")))


def chain_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties per chain and country code, chain subtotals and a grand total,
    over each property's current listing."""
    d = DataFolder(spark, data_dir)
    current = latest_versions(valid_versions(d.listings()))
    coded = join_country_code(current, d.country_codes())
    g = F.col("_g")
    level = (F.when(g == 0, F.lit("chain_country")).when(g == 1, F.lit("chain"))
             .otherwise(F.lit("all")))
    return (coded.rollup("chain_name", "country_code")
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.grouping_id("chain_name", "country_code").alias("_g"))
            .select(level.alias("level"), "chain_name", "country_code", "properties"))


# Listing field paths every line is expected to carry.
EXPECTED_LISTING_PATHS = [
    "propertyId.expedia", "lastUpdated", "starRating", "referencePrice.currency",
    "referencePrice.value", "chainAndBrand.brandId", "chainAndBrand.brandName",
    "chainAndBrand.chainId", "chainAndBrand.chainName", "country",
]


def _kind(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (F.when(s == "STRING", F.lit("as_string"))
            .when(s.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"),
                  F.lit("as_number"))
            .when(s == "VOID", F.lit("as_null"))
            .when(s.startswith("OBJECT"), F.lit("as_object"))
            .otherwise(F.lit("as_other")))


def listing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field path: how many lines carry it as text, number, null, object or other,
    and how many lack it."""
    objs = listing_objects(DataFolder(spark, data_dir).listings())
    top = objs.select(F.explode(F.from_json("line", "map<string,variant>")).alias("k", "v"))
    top_rows = top.select(F.col("k").alias("path"), _kind(F.col("v")).alias("kind"), "v")
    nested = (top_rows.where(F.col("kind") == "as_object")
              .select(F.col("path").alias("parent"),
                      F.explode(F.try_variant_get("v", "$", "map<string,variant>"))
                      .alias("k", "v2"))
              .select(F.concat_ws(".", "parent", "k").alias("path"),
                      _kind(F.col("v2")).alias("kind")))
    kinds = top_rows.select("path", "kind").unionByName(nested)
    counts = kinds.groupBy("path").pivot(
        "kind", ["as_string", "as_number", "as_null", "as_object", "as_other"]).count()
    expected = spark.createDataFrame([(p,) for p in EXPECTED_LISTING_PATHS], "path string")
    lines = objs.count()
    allp = counts.join(expected, "path", "full")
    kind_cols = ["as_string", "as_number", "as_null", "as_object", "as_other"]
    out = allp.select("path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in kind_cols])
    present = sum((F.col(c) for c in kind_cols), F.lit(0))
    return out.withColumn("missing", (F.lit(lines) - present).cast("bigint"))


# Reference SQL (DuckDB) restating the listing parsing rules: a line counts when
# it is one JSON object; fields are read as text.
_LISTING_OBJECTS_CTE = """objs AS (
  SELECT source_file, line_no, received_at, line,
         json_extract_string(line, '$.propertyId.expedia') AS raw_id,
         json_extract_string(line, '$.lastUpdated') AS last_updated,
         json_extract_string(line, '$.starRating') AS stars_text,
         json_extract_string(line, '$.referencePrice.currency') AS currency_text,
         json_extract_string(line, '$.referencePrice.value') AS price_text,
         json_extract_string(line, '$.chainAndBrand.chainName') AS chain_name,
         json_extract_string(line, '$.chainAndBrand.brandName') AS brand_name,
         json_extract_string(line, '$.country') AS country
  FROM listing_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')"""


def trimmed_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _plain_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({x} AS DOUBLE) END")


PRICE_BY_STAR_RATING_SQL = f"""
WITH {_LISTING_OBJECTS_CTE},
obs AS (
  SELECT CASE WHEN regexp_full_match(upper({trimmed_sql('currency_text')}), '[A-Za-z]{{3}}')
              THEN upper({trimmed_sql('currency_text')}) END AS currency,
         {_plain_sql(trimmed_sql('stars_text'))} AS stars,
         {_plain_sql('price_text')} AS price,
         {trimmed_sql('raw_id')} AS pid
  FROM objs)
SELECT currency, stars, count(*) AS listings, count(DISTINCT pid) AS properties,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM obs WHERE currency IS NOT NULL AND stars IS NOT NULL AND price IS NOT NULL
GROUP BY currency, stars
"""

CHAIN_BRAND_SUMMARY_SQL = f"""
WITH {_LISTING_OBJECTS_CTE}
SELECT chain_name, count(*) AS lines, count(DISTINCT {trimmed_sql('raw_id')}) AS properties,
       coalesce(list_sort(list(DISTINCT brand_name) FILTER (WHERE brand_name IS NOT NULL)), [])
         AS brands,
       count(DISTINCT country) AS countries
FROM objs WHERE chain_name IS NOT NULL GROUP BY chain_name
"""

LISTING_LATE_ARRIVALS_SQL = f"""
WITH {_LISTING_OBJECTS_CTE},
t AS (
  SELECT received_at,
         CASE WHEN regexp_full_match(last_updated, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(last_updated, '%d-%m-%Y %H:%M:%S') END AS updated_at
  FROM objs)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated_at) > 2592000000000)
         AS late_lines,
       max((epoch_us(received_at) - epoch_us(updated_at)) / 3.6e9) AS max_delay_hours
FROM t WHERE updated_at IS NOT NULL GROUP BY 1
"""

CHAIN_COUNTRY_ROLLUP_SQL = f"""
WITH {_LISTING_OBJECTS_CTE},
v AS (
  SELECT CASE WHEN regexp_full_match({trimmed_sql('raw_id')}, '[0-9]+')
              THEN try_cast({trimmed_sql('raw_id')} AS BIGINT) END AS pk,
         CASE WHEN regexp_full_match(last_updated,
                   '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(last_updated, '%d-%m-%Y %H:%M:%S') END AS updated_at,
         received_at, source_file, line_no, chain_name, country
  FROM objs),
cur AS (
  SELECT pk, arg_max(struct_pack(chain_name := chain_name, country := country),
                     struct_pack(u := updated_at, r := received_at, f := source_file,
                                 n := line_no)) AS v
  FROM v WHERE pk IS NOT NULL AND updated_at IS NOT NULL GROUP BY pk),
coded AS (SELECT cur.v.chain_name AS chain_name, c.country_code
          FROM cur LEFT JOIN country_codes c ON c.country = cur.v.country)
SELECT CASE WHEN grouping(chain_name, country_code) = 0 THEN 'chain_country'
            WHEN grouping(chain_name, country_code) = 1 THEN 'chain' ELSE 'all' END AS level,
       chain_name, country_code, count(*) AS properties
FROM coded GROUP BY ROLLUP (chain_name, country_code)
"""

VALID_LINES_CTE = f"""{_LISTING_OBJECTS_CTE},
v AS (
  SELECT *, CASE WHEN regexp_full_match({trimmed_sql('raw_id')}, '[0-9]+')
                 THEN try_cast({trimmed_sql('raw_id')} AS BIGINT) END AS pk,
         CASE WHEN regexp_full_match(last_updated,
                   '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(last_updated, '%d-%m-%Y %H:%M:%S') END AS updated_at,
         {_plain_sql('price_text')} AS price
  FROM objs)"""

LISTING_QUARANTINE_SQL = f"""
WITH {VALID_LINES_CTE},
checked AS (
  SELECT l.source_file, l.line_no, l.received_at,
         CASE WHEN v.line_no IS NULL THEN 'unparseable'
              WHEN v.raw_id IS NULL THEN 'missing_id'
              WHEN v.pk IS NULL THEN 'invalid_id'
              WHEN v.updated_at IS NULL THEN 'bad_date'
              WHEN v.price IS NULL THEN 'bad_price'
              WHEN NOT coalesce(regexp_full_match(v.currency_text, '[A-Za-z]{{3}}'), false)
                THEN 'bad_currency' END AS reason
  FROM listing_lines l
  LEFT JOIN (SELECT DISTINCT ON (source_file, line_no) * FROM v) v
    ON v.source_file = l.source_file AND v.line_no = l.line_no)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

LISTING_LATEST_UPSERT_SQL = f"""
WITH {VALID_LINES_CTE},
g AS (SELECT pk,
             arg_max(struct_pack(updated_at := updated_at, received_at := received_at,
                                 star_rating := stars_text, currency := currency_text,
                                 price := price, chain_name := chain_name, country := country),
                     struct_pack(u := updated_at, r := received_at, f := source_file,
                                 n := line_no)) AS pick,
             count(*) AS versions
      FROM v WHERE pk IS NOT NULL AND updated_at IS NOT NULL GROUP BY pk)
SELECT pk AS property_key, pick.updated_at, pick.received_at, pick.star_rating, pick.currency,
       pick.price, pick.chain_name, pick.country, versions
FROM g
"""

_ONE_PER_START_CTE = """one AS (
  SELECT pk, updated_at,
         arg_max(struct_pack(price := price, stars := stars_text, currency := currency_text),
                 struct_pack(r := received_at, f := source_file, n := line_no)) AS pick
  FROM v WHERE pk IS NOT NULL AND updated_at IS NOT NULL GROUP BY pk, updated_at)"""

LISTING_HISTORY_SCD2_SQL = f"""
WITH {VALID_LINES_CTE}, {_ONE_PER_START_CTE}
SELECT pk AS property_key, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY pk ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY pk ORDER BY updated_at) IS NULL AS is_current,
       pick.price AS price, pick.stars AS star_rating, pick.currency AS currency
FROM one
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH {VALID_LINES_CTE},
one AS (
  SELECT pk, updated_at,
         arg_max(struct_pack(price := price,
                             currency := upper({trimmed_sql('currency_text')})),
                 struct_pack(r := received_at, f := source_file, n := line_no)) AS pick
  FROM v WHERE pk IS NOT NULL AND updated_at IS NOT NULL AND price IS NOT NULL
  GROUP BY pk, updated_at),
w AS (SELECT pk, updated_at, pick.price AS price, pick.currency AS currency,
             lag(pick.price) OVER (PARTITION BY pk ORDER BY updated_at) AS previous_price,
             lag(pick.currency) OVER (PARTITION BY pk ORDER BY updated_at) AS previous_currency
      FROM one)
SELECT pk AS property_key, updated_at, previous_price, price, previous_currency, currency,
       CASE WHEN previous_price <> 0 THEN price / previous_price - 1 END AS change_ratio
FROM w WHERE previous_price IS NOT NULL AND previous_price <> price
"""


# The missing-value sentinel as a SQL string literal.
_MISSING_SQL = "'" + MISSING.replace("'", "''") + "'"


def _int_text_sql(x: str) -> str:
    """Spark's string-to-int rule: optional sign and digits, outer white space allowed."""
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN CAST(TRY_CAST(trim({x}) AS INTEGER) AS VARCHAR) END")


LISTING_CLEAN_ROWS_SQL = f"""
WITH o AS (
  SELECT json_extract_string(line, '$.propertyId.expedia') AS raw_id,
         json_extract_string(line, '$.lastUpdated') AS last_updated,
         json_extract_string(line, '$.starRating') AS stars,
         json_extract_string(line, '$.referencePrice.currency') AS currency,
         json_extract_string(line, '$.referencePrice.value') AS price,
         json_extract_string(line, '$.chainAndBrand.brandId') AS brand_id,
         json_extract_string(line, '$.chainAndBrand.chainId') AS chain_id,
         json_extract_string(line, '$.chainAndBrand.brandName') AS brand_name,
         json_extract_string(line, '$.chainAndBrand.chainName') AS chain_name,
         json_extract_string(line, '$.country') AS country
  FROM listing_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT CASE WHEN regexp_full_match(raw_id, '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim(raw_id) AS INTEGER) END AS listing_source_site,
       CASE WHEN last_updated IS NULL THEN {_MISSING_SQL}
            WHEN regexp_full_match(last_updated,
                 '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN strftime(try_strptime(last_updated, '%d-%m-%Y %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
       END AS property_modified_date,
       coalesce(stars, {_MISSING_SQL}) AS star_rating,
       coalesce(currency, {_MISSING_SQL}) AS currency,
       CASE WHEN price IS NULL THEN {_MISSING_SQL}
            ELSE CAST(TRY_CAST(trim(price) AS DOUBLE) AS VARCHAR) END AS usd_price,
       struct_pack(
         brand_id := '"brand_id": ' || CASE WHEN brand_id IS NULL THEN {_MISSING_SQL}
                                            ELSE {_int_text_sql('brand_id')} END,
         chain_id := '"chain_id": ' || CASE WHEN chain_id IS NULL THEN {_MISSING_SQL}
                                            ELSE {_int_text_sql('chain_id')} END,
         brand_name := '"brand_name": ' || coalesce(brand_name, {_MISSING_SQL}),
         chain_name := '"chain_name": ' || coalesce(chain_name, {_MISSING_SQL})) AS chain_and_brand,
       c.country_code
FROM o LEFT JOIN country_codes c ON c.country = o.country
"""

_EXPECTED_PATHS_SQL = ", ".join(f"('{p}')" for p in EXPECTED_LISTING_PATHS)

LISTING_SCHEMA_DRIFT_SQL = f"""
WITH objs AS (SELECT line FROM listing_lines
              WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
total AS (SELECT count(*) AS n FROM objs),
top AS (SELECT line, k, json_extract(line, '$."' || k || '"') AS j
        FROM (SELECT line, unnest(json_keys(line)) AS k FROM objs)),
kinds AS (
  SELECT k AS path, json_type(j) AS t FROM top
  UNION ALL
  SELECT k || '.' || k2, json_type(json_extract(j, '$."' || k2 || '"'))
  FROM (SELECT k, j, unnest(json_keys(j)) AS k2 FROM top WHERE json_type(j) = 'OBJECT')),
paths AS (SELECT path FROM kinds UNION SELECT * FROM (VALUES {_EXPECTED_PATHS_SQL}) e(path)),
c AS (SELECT path,
             count(*) FILTER (WHERE t = 'VARCHAR') AS as_string,
             count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS as_number,
             count(*) FILTER (WHERE t = 'NULL') AS as_null,
             count(*) FILTER (WHERE t = 'OBJECT') AS as_object,
             count(*) FILTER (WHERE t NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE',
                                              'NULL', 'OBJECT')) AS as_other
      FROM kinds GROUP BY path)
SELECT p.path, coalesce(as_string, 0) AS as_string, coalesce(as_number, 0) AS as_number,
       coalesce(as_null, 0) AS as_null, coalesce(as_object, 0) AS as_object,
       coalesce(as_other, 0) AS as_other,
       total.n - coalesce(as_string + as_number + as_null + as_object + as_other, 0) AS missing
FROM paths p LEFT JOIN c USING (path) CROSS JOIN total
"""
