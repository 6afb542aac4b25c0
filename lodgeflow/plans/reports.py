"""Reports over the amenity feed and the country lookups.

All are aggregations whose partial (map-side) phase shrinks the data before the
shuffle: counts, distinct counts and sketches per group.  Per-row work is done
inside the row's arrays (distinct keys per row) before exploding, so each row
is counted once per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions import nested, text
from lodgeflow.functions.ids import DIGITS, id_status, property_key, trim_ws
from lodgeflow.functions.listing import is_object, parse_record
from lodgeflow.functions.offers import is_well_formed, parse_unit
from lodgeflow.operators.categories import categorize_keys, mapping_last
from lodgeflow.operators.countries import broadcast_if_small, join_country_code
from lodgeflow.plans import sql_parts as q
from lodgeflow.plans.listings import listing_objects
from lodgeflow.schemas import PROPERTY_GROUPS, ROOM_GROUPS
from lodgeflow.sources.feeds import DataFolder


def _row_keys(feed: DataFrame) -> Column:
    """Distinct non-empty snake keys of all non-null elements of a feed row."""
    return F.array_distinct(text.non_empty(text.snake_keys(nested.all_elements(feed))))


def feed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids and top-level columns per source file and overall."""
    feed = DataFolder(spark, data_dir).amenities()
    return (feed.rollup("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("propertyId.expedia").alias("properties"))
            .withColumn("columns", F.lit(len(feed.columns))))


FEED_ROW_COUNT_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT propertyId.expedia) AS properties,
       CAST(7 AS INTEGER) AS columns
FROM lodging_amenities GROUP BY ROLLUP (source_file)
"""

# Default preview size of the smallest-id report.
FIRST_IDS = 1000


def first_properties_by_id(spark: SparkSession, data_dir: str, n: int = FIRST_IDS) -> DataFrame:
    """The ``n`` smallest all-digit ids with their record counts (a top-k report)."""
    feed = DataFolder(spark, data_dir).amenities()
    raw = F.col("propertyId.expedia")
    keyed = feed.select(F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))
                        .alias("property_key"), "received_at")
    return (keyed.where(F.col("property_key").isNotNull())
            .groupBy("property_key")
            .agg(F.count(F.lit(1)).alias("feed_rows"),
                 F.max("received_at").alias("last_received_at"))
            .orderBy("property_key").limit(n))


FIRST_PROPERTIES_BY_ID_SQL = f"""
WITH k AS (SELECT CASE WHEN regexp_full_match(propertyId.expedia, '[0-9]+')
                       THEN try_cast(propertyId.expedia AS BIGINT) END AS property_key, received_at
           FROM lodging_amenities)
SELECT property_key, count(*) AS feed_rows, max(received_at) AS last_received_at
FROM k WHERE property_key IS NOT NULL GROUP BY property_key ORDER BY property_key LIMIT {FIRST_IDS}
"""


def amenity_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed records list exactly n amenities, with properties and share."""
    feed = DataFolder(spark, data_dir).amenities()
    dist = (feed.select(nested.element_count(feed).alias("n"), "propertyId.expedia")
            .groupBy("n").agg(F.count(F.lit(1)).alias("rows"),
                              F.count_distinct("expedia").alias("properties")))
    # The distribution has one row per list size: the total is a window over it.
    total = F.sum("rows").over(Window.partitionBy())
    return dist.withColumn("share", F.col("rows") / total)


AMENITY_COUNT_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT CAST(len({q.ALL_ELEMENTS}) AS INTEGER) AS n, count(*) AS rows,
                  count(DISTINCT propertyId.expedia) AS properties
           FROM lodging_amenities GROUP BY 1)
SELECT n, rows, properties, rows / sum(rows) OVER () AS share FROM d
"""


def amenity_group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill statistics of every amenity group, in one pass over the feed."""
    feed = DataFolder(spark, data_dir).amenities()
    stats = []

    def size_of(present: Column, items: Column) -> Column:
        """Without ANSI mode, the size of a missing list would be -1."""
        return F.when(present.isNotNull(), F.size(items))

    for struct_col, label in (("propertyAmenities", "property"), ("roomAmenities", "room")):
        for g in nested.group_names(feed, struct_col):
            lst = F.col(struct_col).getField(g)
            stats.append(F.struct(
                F.lit(label).alias("struct"), F.lit(g).alias("group"),
                F.count(lst).alias("rows_present"),
                F.count(F.when(F.size(lst) > 0, 1)).alias("rows_non_empty"),
                F.avg(size_of(lst, lst)).alias("avg_length"),
                F.coalesce(F.sum(size_of(lst, F.filter(lst, lambda x: x.isNull()))), F.lit(0))
                .cast("bigint").alias("null_elements"),
                F.coalesce(F.sum(size_of(lst, F.filter(lst, lambda x: x == ""))), F.lit(0))
                .cast("bigint").alias("empty_strings")))
    return feed.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def _group_fill_sql() -> str:
    parts = []
    for struct_col, label, groups in (("propertyAmenities", "property", PROPERTY_GROUPS),
                                      ("roomAmenities", "room", ROOM_GROUPS)):
        for g in groups:
            lst = f'{struct_col}."{g}"'
            parts.append(
                f"SELECT '{label}' AS struct, '{g}' AS \"group\", count({lst}) AS rows_present, "
                f"count(*) FILTER (WHERE len({lst}) > 0) AS rows_non_empty, "
                f"avg(len({lst})) AS avg_length, "
                f"CAST(coalesce(sum(len(list_filter({lst}, lambda x: x IS NULL))), 0) AS BIGINT)"
                f" AS null_elements, "
                f"CAST(coalesce(sum(len(list_filter({lst}, lambda x: x = ''))), 0) AS BIGINT)"
                f" AS empty_strings FROM lodging_amenities")
    return "\nUNION ALL\n".join(parts)


AMENITY_GROUP_FILL_SQL = _group_fill_sql()


def amenity_key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and properties per snake key, with its last-wins category or none."""
    d = DataFolder(spark, data_dir)
    feed = d.amenities()
    rows = feed.select(trim_ws(F.col("propertyId.expedia")).alias("pid"), _row_keys(feed).alias("keys"))
    # An inner explode would have the keys built twice, once to find rows without any.
    per_key = (rows.select("pid", F.explode_outer("keys").alias("amenity_key"))
               .where(F.col("amenity_key").isNotNull()).groupBy("amenity_key")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pid").alias("properties")))
    last = broadcast_if_small(mapping_last(d.mapping()))
    out = per_key.join(last, per_key["amenity_key"] == last["amenity"], "left")
    return out.select("amenity_key", "rows", "properties", "category",
                      F.col("category").isNotNull().alias("mapped"))


AMENITY_KEY_FREQUENCY_SQL = f"""
WITH {q.MAPPING_VALUES_CTE},
rk AS (SELECT regexp_replace(propertyId.expedia, '^\\s+|\\s+$', '', 'g') AS pid,
              list_distinct(list_filter(list_transform({q.ALL_ELEMENTS}, lambda t: {q.snake('t')}),
                                        lambda x: x <> '')) AS ks
       FROM lodging_amenities),
k AS (SELECT unnest(ks) AS amenity_key, pid FROM rk),
f AS (SELECT amenity_key, count(*) AS rows, count(DISTINCT pid) AS properties
      FROM k GROUP BY amenity_key)
SELECT f.amenity_key, f.rows, f.properties, m.cats[-1] AS category, m.cats[-1] IS NOT NULL AS mapped
FROM f LEFT JOIN mapping_values m ON m.amenity = f.amenity_key
"""


def _keyed_feed(d: DataFolder, code_col: str = "country_code") -> DataFrame:
    feed = d.amenities()
    rows = feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"),
                       "country", _row_keys(feed).alias("keys"))
    return join_country_code(rows, d.country_codes(), out_col=code_col)


def top_amenities_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country code, the ``k`` keys held by the most properties (a top-k report)."""
    rows = _keyed_feed(DataFolder(spark, data_dir))
    rows = rows.where(F.col("property_key").isNotNull() & F.col("country_code").isNotNull())
    counts = (rows.select("country_code", "property_key", F.explode("keys").alias("amenity_key"))
              .distinct()
              .groupBy("country_code", "amenity_key")
              .agg(F.count(F.lit(1)).alias("properties")))
    w = Window.partitionBy("country_code").orderBy(F.col("properties").desc(), "amenity_key")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country_code", "rank", "amenity_key", "properties"))


TOP_AMENITIES_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT {q.property_key('propertyId.expedia')} AS pk, c.country_code,
                  list_distinct(list_filter(list_transform({q.ALL_ELEMENTS},
                                lambda t: {q.snake('t')}), lambda x: x <> '')) AS ks
           FROM lodging_amenities a JOIN country_codes c ON c.country = a.country),
p AS (SELECT country_code, unnest(ks) AS amenity_key, pk FROM r WHERE pk IS NOT NULL),
c AS (SELECT country_code, amenity_key, count(DISTINCT pk) AS properties FROM p GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code
                      ORDER BY properties DESC, amenity_key) AS INTEGER) AS rank FROM c)
SELECT country_code, rank, amenity_key, properties FROM rk WHERE rank <= 10
"""


def category_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's properties offering each category."""
    d = DataFolder(spark, data_dir)
    rows = _keyed_feed(d).where(F.col("property_key").isNotNull()
                                & F.col("country_code").isNotNull())
    rows = categorize_keys(rows, "keys", "cats", mapping_last(d.mapping()))
    per_cat = (rows.select("country_code", "property_key", F.explode("cats").alias("category"))
               .groupBy("country_code", "category")
               .agg(F.count_distinct("property_key").alias("properties")))
    per_country = (rows.where(F.size("keys") > 0).groupBy("country_code")
                   .agg(F.count_distinct("property_key").alias("country_properties")))
    return (per_cat.join(per_country, "country_code")
            .withColumn("share", F.col("properties") / F.col("country_properties")))


def theme_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and properties per normalised theme and country code."""
    d = DataFolder(spark, data_dir)
    feed = d.amenities()
    themes = F.array_distinct(F.filter(F.transform("popularAmenities",
                                                   lambda t: F.upper(trim_ws(t))),
                                       lambda t: t.isNotNull() & (t != "")))
    rows = feed.select(trim_ws(F.col("propertyId.expedia")).alias("pid"), "country",
                       F.explode(themes).alias("theme"))
    rows = join_country_code(rows, d.country_codes())
    return (rows.groupBy("theme", "country_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pid").alias("properties")))


THEME_FREQUENCY_SQL = """
WITH t AS (SELECT regexp_replace(propertyId.expedia, '^\\s+|\\s+$', '', 'g') AS pid, country,
                  list_distinct(list_filter(list_transform(popularAmenities,
                       lambda x: upper(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
                       lambda x: x IS NOT NULL AND x <> '')) AS th
           FROM lodging_amenities),
e AS (SELECT pid, country, unnest(th) AS theme FROM t)
SELECT theme, c.country_code, count(*) AS rows, count(DISTINCT pid) AS properties
FROM e LEFT JOIN country_codes c ON c.country = e.country GROUP BY ALL
"""


def amenity_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snake keys written in two or more raw spellings, with the spellings."""
    feed = DataFolder(spark, data_dir).amenities()
    els = nested.all_elements(feed)
    spellings = (feed.select(F.explode(F.array_distinct(els)).alias("spelling"))
                 .select(text.snake_key(F.col("spelling")).alias("amenity_key"), "spelling")
                 .distinct()
                 .groupBy("amenity_key")
                 .agg(F.array_sort(F.collect_list("spelling")).alias("spellings")))
    spellings = spellings.where((F.size("spellings") >= 2) & (F.col("amenity_key") != ""))
    rows = (feed.select(F.explode(F.array_distinct(text.snake_keys(els))).alias("amenity_key"))
            .groupBy("amenity_key").agg(F.count(F.lit(1)).alias("rows")))
    return (spellings.join(rows, "amenity_key")
            .select("amenity_key", "spellings", F.size("spellings").alias("n_spellings"), "rows"))


AMENITY_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT DISTINCT x AS spelling, {q.snake('x')} AS amenity_key
           FROM lodging_amenities, unnest({q.ALL_ELEMENTS}) AS u(x)),
g AS (SELECT amenity_key, list_sort(list(spelling)) AS spellings FROM s GROUP BY amenity_key
      HAVING count(*) >= 2 AND amenity_key <> ''),
r AS (SELECT unnest(list_distinct(list_transform({q.ALL_ELEMENTS}, lambda t: {q.snake('t')})))
             AS amenity_key FROM lodging_amenities),
rc AS (SELECT amenity_key, count(*) AS rows FROM r GROUP BY amenity_key)
SELECT g.amenity_key, g.spellings, CAST(len(g.spellings) AS INTEGER) AS n_spellings, rc.rows
FROM g JOIN rc USING (amenity_key)
"""

# Relative standard deviation of the distinct-count sketches: 1%, so a 10% error
# bound holds with a wide margin.
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and sketch-estimated distinct ids and spellings per country code.

    One pass and one aggregation: each row is exploded into its elements (a row
    without elements stays as one row), rows are counted at their first
    position, and both distinct counts are HyperLogLog++ sketches merged across
    tasks, so no group is ever gathered in one place.
    """
    d = DataFolder(spark, data_dir)
    feed = d.amenities()
    coded = join_country_code(
        feed.select("country", F.col("propertyId.expedia").alias("pid"),
                    nested.all_elements(feed).alias("els")), d.country_codes())
    exploded = coded.select("country_code", "pid", F.posexplode_outer("els").alias("pos", "el"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return (exploded.groupBy("country_code")
            .agg(F.count(F.when(first, 1)).alias("rows"),
                 F.approx_count_distinct("pid", DISTINCT_SKETCH_RSD).alias("approx_properties"),
                 F.approx_count_distinct("el", DISTINCT_SKETCH_RSD).alias("approx_spellings")))


def _loose(c: Column) -> Column:
    return F.lower(trim_ws(c))


def country_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country value of both feeds with its codes under three lookups."""
    d = DataFolder(spark, data_dir)
    amen = d.amenities().select("country", F.lit(1).alias("a"), F.lit(0).alias("l"))
    lst = listing_objects(d.listings()).select(F.col("rec")["country"].alias("country"),
                                               F.lit(0).alias("a"), F.lit(1).alias("l"))
    counts = (amen.unionByName(lst).groupBy("country")
              .agg(F.sum("a").cast("bigint").alias("amenity_rows"),
                   F.sum("l").cast("bigint").alias("listing_rows")))
    std = d.country_codes()
    out = join_country_code(counts, std, out_col="standard_code")
    out = join_country_code(out, d.legacy_country_codes(), out_col="legacy_code")
    loose = broadcast_if_small(std.select(_loose(F.col("country")).alias("_lk"),
                                          F.col("country_code").alias("loose_code")))
    out = out.join(loose, _loose(F.col("country")) == F.col("_lk"), "left").drop("_lk")
    return out.select("country", "amenity_rows", "listing_rows", "standard_code", "legacy_code",
                      "loose_code")


def country_code_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose legacy code differs from the standard one, with collisions."""
    d = DataFolder(spark, data_dir)
    std = d.country_codes().select("country", F.col("country_code").alias("standard_code"))
    leg = d.legacy_country_codes().select("country", F.col("country_code").alias("legacy_code"))
    diff = std.join(leg, "country").where(F.col("standard_code") != F.col("legacy_code"))
    others = std.select(F.col("country").alias("other"), F.col("standard_code").alias("oc"))
    coll = (diff.join(others, (F.col("oc") == F.col("legacy_code"))
                      & (F.col("other") != F.col("country")), "left")
            .groupBy("country", "standard_code", "legacy_code")
            .agg(F.array_sort(F.collect_list("other")).alias("collides_with")))
    affected = (d.amenities().groupBy("country").agg(F.count(F.lit(1)).alias("affected_rows")))
    out = coll.join(affected, "country", "left")
    return out.select("country", "standard_code", "legacy_code", "collides_with",
                      F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows"))


COUNTRY_CODE_DISAGREEMENTS_SQL = """
WITH d AS (SELECT s.country, s.country_code AS standard_code, l.country_code AS legacy_code
           FROM country_codes s JOIN country_codes_legacy l USING (country)
           WHERE s.country_code <> l.country_code)
SELECT d.country, d.standard_code, d.legacy_code,
       coalesce((SELECT list_sort(list(o.country)) FROM country_codes o
                 WHERE o.country_code = d.legacy_code AND o.country <> d.country), []) AS collides_with,
       (SELECT count(*) FROM lodging_amenities a WHERE a.country = d.country) AS affected_rows
FROM d
"""


def property_id_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw id spelling of both feeds: its 64-bit key, status and occurrences."""
    d = DataFolder(spark, data_dir)
    ids = (d.amenities().select(F.col("propertyId.expedia").alias("raw_id"))
           .unionByName(listing_objects(d.listings())
                        .select(F.col("rec")["propertyId"]["expedia"].alias("raw_id"))))
    counts = ids.groupBy("raw_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_id", property_key(F.col("raw_id")).alias("property_key"),
                         id_status(F.col("raw_id")).alias("status"), "rows")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file of the three feeds: rows, exact repeats, unusable rows and
    arrival span.  Rows are first counted per distinct content, then per file.  A digest
    stands for the content, so no task has to hold whole rows."""
    d = DataFolder(spark, data_dir)
    amen = d.amenities()
    amen_bad = ~F.coalesce(trim_ws(F.col("propertyId.expedia")).rlike(DIGITS), F.lit(False))
    lines = d.listings()
    line_bad = ~is_object(parse_record(F.col("line")))
    units = d.offers()
    unit_bad = ~is_well_formed(parse_unit(F.col("unit_xml")))

    def audit(df: DataFrame, feed: str, bad: Column) -> DataFrame:
        content = F.to_json(F.struct(*[c for c in df.columns if c not in ("source_file", "received_at")]),
                            {"ignoreNullFields": "false"})
        distinct = (df.select("source_file", "received_at", F.sha2(content, 256).alias("_content"), bad.alias("_bad"))
                    .groupBy("source_file", "received_at", "_content", "_bad").agg(F.count(F.lit(1)).alias("_n")))
        return (distinct.groupBy("source_file")
                .agg(F.sum("_n").alias("rows"),
                     (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
                     F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0))
                     .alias("bad_rows"),
                     F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at"))
                .select(F.lit(feed).alias("feed"), "*"))

    return (audit(amen, "amenities", amen_bad).unionByName(audit(lines, "listings", line_bad))
            .unionByName(audit(units, "offers", unit_bad)))


CATEGORY_COVERAGE_BY_COUNTRY_SQL = f"""
WITH {q.MAPPING_VALUES_CTE},
{q.MAPPING_LAST_MAP_CTE},
r AS (SELECT {q.property_key('propertyId.expedia')} AS pk, c.country_code,
             list_distinct(list_filter(list_transform({q.ALL_ELEMENTS},
                           lambda t: {q.snake('t')}), lambda x: x <> '')) AS ks
      FROM lodging_amenities a JOIN country_codes c ON c.country = a.country),
rc AS (SELECT pk, country_code, ks, {q.last_wins('ks')} AS cats
       FROM r CROSS JOIN mapping_last ml WHERE pk IS NOT NULL),
per_cat AS (SELECT country_code, unnest(cats) AS category, pk FROM rc),
pc AS (SELECT country_code, category, count(DISTINCT pk) AS properties FROM per_cat GROUP BY ALL),
cp AS (SELECT country_code, count(DISTINCT pk) AS country_properties FROM rc
       WHERE len(ks) > 0 GROUP BY ALL)
SELECT pc.country_code, category, properties, country_properties,
       properties / country_properties AS share
FROM pc JOIN cp USING (country_code)
"""

_RAW_IDS_CTE = """ids AS (
  SELECT propertyId.expedia AS raw_id FROM lodging_amenities
  UNION ALL
  SELECT json_extract_string(line, '$.propertyId.expedia') FROM listing_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT')"""

PROPERTY_ID_CLEANUP_SQL = f"""
WITH {_RAW_IDS_CTE},
c AS (SELECT raw_id, count(*) AS rows FROM ids GROUP BY raw_id),
k AS (SELECT raw_id, rows, {q.property_key('raw_id')} AS property_key,
             regexp_replace(raw_id, '^\\s+|\\s+$', '', 'g') AS t FROM c)
SELECT raw_id, property_key,
       CASE WHEN raw_id IS NULL THEN 'missing'
            WHEN property_key IS NULL THEN 'invalid'
            WHEN t <> raw_id THEN 'padded'
            WHEN length(t) > 1 AND starts_with(t, '0') THEN 'leading_zero'
            ELSE 'ok' END AS status,
       rows
FROM k
"""

COUNTRY_CODE_REPORT_SQL = """
WITH v AS (
  SELECT country, 1 AS a, 0 AS l FROM lodging_amenities
  UNION ALL
  SELECT json_extract_string(line, '$.country'), 0, 1 FROM listing_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
c AS (SELECT country, CAST(sum(a) AS BIGINT) AS amenity_rows, CAST(sum(l) AS BIGINT) AS listing_rows
      FROM v GROUP BY country)
SELECT c.country, amenity_rows, listing_rows, s.country_code AS standard_code,
       g.country_code AS legacy_code, o.country_code AS loose_code
FROM c LEFT JOIN country_codes s ON s.country = c.country
LEFT JOIN country_codes_legacy g ON g.country = c.country
LEFT JOIN country_codes o
  ON lower(regexp_replace(o.country, '^\\s+|\\s+$', '', 'g'))
   = lower(regexp_replace(c.country, '^\\s+|\\s+$', '', 'g'))
"""


def mapping_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of receipt, the share of amenity keys and of their occurrences that the mapping covers."""
    d = DataFolder(spark, data_dir)
    return mapping_coverage_by_month(d.amenities(), d.mapping())


def mapping_coverage_by_month(feed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Coverage of the feed's keys by those mapping keys that have a category.

    Occurrences are counted per month and key before the mapping is joined, so the
    join and the shuffles see each key once a month.
    """
    rows = feed.select(F.trunc("received_at", "month").alias("month"), _row_keys(feed).alias("keys"))
    counted = (rows.select("month", F.explode("keys").alias("amenity_key")).groupBy("month", "amenity_key")
               .agg(F.count("*").alias("n")))
    covered = mapping_last(mapping).select(F.col("amenity").alias("amenity_key"), F.lit(True).alias("covered"))
    totals = counted.join(broadcast_if_small(covered), "amenity_key", "left").groupBy("month").agg(
        F.count("*").alias("keys"), F.count("covered").alias("covered_keys"),
        F.sum("n").alias("occurrences"), F.sum(F.when(F.col("covered"), F.col("n"))).alias("covered_occurrences"))
    every = rows.groupBy("month").agg(F.count("*").alias("feed_rows")).join(totals, "month", "left")
    numbers = ["keys", "covered_keys", "occurrences", "covered_occurrences"]
    every = every.select("month", "feed_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    return every.select("month", "feed_rows", "keys", "covered_keys", share("covered_keys", "keys").alias("key_share"),
                        "occurrences", "covered_occurrences",
                        share("covered_occurrences", "occurrences").alias("occurrence_share"))


MAPPING_COVERAGE_TREND_SQL = f"""
WITH {q.MAPPING_VALUES_CTE},
rows AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month,
                list_filter(list_distinct(list_transform({q.ALL_ELEMENTS}, lambda x: {q.snake('x')})), lambda k: k <> '') AS keys
         FROM lodging_amenities),
named AS (SELECT month, unnest(keys) AS k FROM rows),
marked AS (SELECT month, k, k IN (SELECT amenity FROM mapping_values WHERE len(cats) > 0) AS covered FROM named),
totals AS (SELECT month, count(DISTINCT k) AS keys, count(DISTINCT k) FILTER (WHERE covered) AS covered_keys,
                  count(*) AS occurrences, count(*) FILTER (WHERE covered) AS covered_occurrences FROM marked GROUP BY month)
SELECT month, feed_rows, keys, covered_keys, covered_keys / keys AS key_share, occurrences, covered_occurrences,
       covered_occurrences / occurrences AS occurrence_share
FROM (SELECT month, count(*) AS feed_rows FROM rows GROUP BY month) JOIN totals USING (month)
"""
