"""Prices and listings as they stood at a given time, without hindsight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.ids import property_key
from lodgeflow.functions.listing import clean_currency, day_first_timestamp, listing_columns
from lodgeflow.operators.as_of import with_latest_known, with_quote_as_of
from lodgeflow.operators.countries import join_country_code
from lodgeflow.operators.ordering import latest_per_key, with_previous
from lodgeflow.plans import sql_parts
from lodgeflow.plans.listings import VALID_LINES_CTE, VERSION_ORDER, listing_objects, trimmed_sql, valid_versions
from lodgeflow.session import written
from lodgeflow.sources.feeds import DataFolder

# The currency that rates are given in.  It has no quotes of its own.
RATE_CURRENCY = "USD"
# Prices are summed exactly, so taking one out again leaves nothing behind.
EXACT_PRICE = "decimal(38,10)"


def property_listing_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amenity record with the listing that was known when it arrived."""
    d = DataFolder(spark, data_dir)
    return with_listing_known(d.amenities(), valid_versions(d.listings()))


def with_listing_known(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Feed rows that have a property key, each with the key's newest version received by then."""
    records = (feed.select(property_key(F.col("propertyId.expedia")).alias("property_key"), "received_at", "source_file")
               .where(F.col("property_key").isNotNull()))
    known = versions.withColumn("listing_updated_at", F.col("updated_at"))
    return with_latest_known(records, known, "property_key", "received_at", VERSION_ORDER,
                             ["listing_updated_at", "star_rating", "price", "currency", "chain_name"])


def with_dollar_rate(rows: DataFrame, rates: DataFrame, day: Column) -> DataFrame:
    """Add ``rate_date`` and ``rate``, the dollars for one unit of ``currency`` on ``day``."""
    quotes = rates.select("currency", F.col("rate_date").alias("quoted_on"), F.col("usd_per_unit").alias("rate"))
    found = with_quote_as_of(rows, quotes.where(F.col("currency") != RATE_CURRENCY), "currency", day, ["rate"])
    dollars = F.col("currency") == RATE_CURRENCY
    return (found.withColumn("rate_date", F.when(dollars, day).otherwise(F.col("quote_day")))
            .withColumn("rate", F.when(dollars, 1.0).otherwise(F.col("rate"))).drop("quote_day"))


def listing_currency_normalised_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing price in US dollars at the exchange rate of its update day."""
    d = DataFolder(spark, data_dir)
    return dollar_prices(d.listings(), d.currency_rates())


def dollar_prices(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Prices of listing lines in dollars; NULL where the currency had no quote yet."""
    rec = F.col("rec")
    fields = listing_columns(rec)
    prices = listing_objects(lines).select(
        "source_file", "line_no", fields["property_key"].alias("property_key"),
        day_first_timestamp(rec["lastUpdated"]).alias("updated_at"),
        clean_currency(fields["currency"]).alias("currency"), fields["price"].alias("price"))
    prices = prices.where("updated_at IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL")
    return (with_dollar_rate(prices, rates, F.col("updated_at").cast("date"))
            .select("source_file", "line_no", "property_key", "updated_at", "currency", "price", "rate_date", "rate",
                    (F.col("price") * F.col("rate")).alias("usd_price")))


def country_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean listing price per country in dollars, last known prices carried forward."""
    d = DataFolder(spark, data_dir)
    return monthly_price_index(valid_versions(d.listings()), d.currency_rates(), d.country_codes())


def monthly_price_index(versions: DataFrame, rates: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``(month, country_code, properties, avg_usd_price, change_ratio)``.

    A property's price only changes the sums of its country and currency in the
    months in which it has a new version: the new price comes in and the one
    before goes out.  Running sums of these changes along the calendar give each
    month's total, so no property is repeated for the months in between.
    """
    priced = (join_country_code(versions.withColumn("currency", clean_currency(F.col("currency"))), country_codes)
              .where("price IS NOT NULL AND currency IS NOT NULL AND country_code IS NOT NULL")
              .withColumn("price", F.col("price").cast(EXACT_PRICE))
              .withColumn("month", F.trunc("updated_at", "month")))
    state = ["country_code", "currency", "price"]
    monthly = written(latest_per_key(priced, ["property_key", "month"], [F.col(c) for c in VERSION_ORDER], state), "monthly-prices")
    before = with_previous(monthly, ["property_key"], [F.col("month")], state, F.year("month"))
    changes = before.select("month", *state, F.lit(1).alias("n")).union(
        before.where(F.col("prev_price").isNotNull())
        .select("month", "prev_country_code", "prev_currency", -F.col("prev_price"), F.lit(-1)))
    changes = changes.groupBy("month", "country_code", "currency").agg(F.sum("n").alias("n"), F.sum("price").alias("price"))

    last_month = F.max("month").over(Window.partitionBy())
    following = F.lead("month").over(Window.partitionBy("country_code", "currency").orderBy("month"))
    so_far = (Window.partitionBy("country_code", "currency").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.add_months(following, -1), last_month)
    totals = (changes.withColumn("until", until).withColumn("n", F.sum("n").over(so_far))
              .withColumn("price", F.sum("price").over(so_far))
              .withColumn("month", F.explode(F.expr("sequence(month, until, interval 1 month)"))))
    rated = with_dollar_rate(totals.where("n > 0"), rates, F.last_day("month")).where(F.col("rate").isNotNull())
    index = rated.groupBy("month", "country_code").agg(
        F.sum("n").alias("properties"), (F.sum(F.col("price").cast("double") * F.col("rate")) / F.sum("n")).alias("avg_usd_price"))
    months = Window.partitionBy("country_code").orderBy("month")
    earlier = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("avg_usd_price").over(months))
    return index.withColumn("change_ratio", F.when(earlier != 0, F.col("avg_usd_price") / earlier - 1))


_CURRENCY = f"upper({trimmed_sql('currency_text')})"

# Reference SQL (DuckDB), written the long way: each row meets every earlier version.
PROPERTY_LISTING_POINT_IN_TIME_SQL = f"""
WITH {VALID_LINES_CTE},
records AS (SELECT row_number() OVER () AS id, {sql_parts.property_key("propertyId.expedia")} AS property_key,
                   received_at, source_file FROM lodging_amenities),
found AS (
  SELECT r.property_key, r.received_at, r.source_file,
         arg_max(struct_pack(updated_at := v.updated_at, stars := v.stars_text, price := v.price,
                             currency := v.currency_text, chain := v.chain_name),
                 struct_pack(u := v.updated_at, r := v.received_at, f := v.source_file, n := v.line_no)) AS pick
  FROM records r LEFT JOIN v ON v.pk = r.property_key AND v.received_at <= r.received_at AND v.updated_at IS NOT NULL
  WHERE r.property_key IS NOT NULL GROUP BY r.id, r.property_key, r.received_at, r.source_file)
SELECT property_key, received_at, source_file, pick.updated_at, pick.stars, pick.price, pick.currency, pick.chain
FROM found
"""

_DOLLAR_RATES = """rates AS (
  SELECT currency, rate_date, usd_per_unit AS rate FROM currency_rates WHERE currency <> 'USD')"""

LISTING_CURRENCY_NORMALISED_PRICES_SQL = f"""
WITH {VALID_LINES_CTE}, {_DOLLAR_RATES},
prices AS (SELECT *, {_CURRENCY} AS code, CAST(updated_at AS DATE) AS day FROM v
           WHERE updated_at IS NOT NULL AND price IS NOT NULL AND regexp_full_match({_CURRENCY}, '[A-Z]{{3}}'))
SELECT source_file, line_no, pk AS property_key, updated_at, code AS currency, price,
       CASE WHEN code = 'USD' THEN day ELSE q.rate_date END AS rate_date,
       CASE WHEN code = 'USD' THEN 1 ELSE q.rate END AS rate,
       price * CASE WHEN code = 'USD' THEN 1 ELSE q.rate END AS usd_price
FROM prices p ASOF LEFT JOIN rates q ON p.code = q.currency AND p.day >= q.rate_date
"""

COUNTRY_PRICE_INDEX_SQL = f"""
WITH {VALID_LINES_CTE}, {_DOLLAR_RATES},
priced AS (SELECT pk, updated_at, received_at, source_file, line_no, price, {_CURRENCY} AS code, c.country_code
           FROM v JOIN country_codes c USING (country)
           WHERE pk IS NOT NULL AND updated_at IS NOT NULL AND price IS NOT NULL
             AND regexp_full_match({_CURRENCY}, '[A-Z]{{3}}')),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), max(updated_at), INTERVAL 1 MONTH))
                       AS DATE) AS month FROM priced),
known AS (SELECT month, pk, arg_max(struct_pack(price := price, code := code, country := country_code),
                                    struct_pack(u := updated_at, r := received_at, f := source_file, n := line_no)) AS pick
          FROM months JOIN priced ON updated_at < month + INTERVAL 1 MONTH GROUP BY month, pk),
rated AS (SELECT month, pick.country AS country_code,
                 pick.price * CASE WHEN pick.code = 'USD' THEN 1 ELSE q.rate END AS usd
          FROM (SELECT *, pick.code AS code, last_day(month) AS day FROM known) k
          ASOF LEFT JOIN rates q ON k.code = q.currency AND k.day >= q.rate_date),
means AS (SELECT month, country_code, count(*) AS properties, avg(usd) AS avg_usd_price
          FROM rated WHERE usd IS NOT NULL GROUP BY month, country_code)
SELECT a.month, a.country_code, a.properties, a.avg_usd_price, a.avg_usd_price / nullif(b.avg_usd_price, 0) - 1 AS change_ratio
FROM means a LEFT JOIN means b ON b.country_code = a.country_code AND b.month = a.month - INTERVAL 1 MONTH
"""
