"""Readers for the lodging tables, each with its declared schema.

A data folder holds one Parquet table per name (``lodging_amenities.parquet``,
``listing_lines.parquet`` ...).  ``DataFolder`` resolves and reads them; the jobs
in ``lodgeflow.plans`` take such a folder as their only input path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgeflow import schemas


def read_amenity_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The amenity feed with its declared nested schema."""
    return spark.read.schema(schemas.AMENITY_FEED_SCHEMA).format(fmt).load(path)


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw listing lines with their delivery columns."""
    return spark.read.schema(schemas.LISTING_LINES_SCHEMA).parquet(path)


def read_offer_units(spark: SparkSession, path: str) -> DataFrame:
    """Raw offer units with their delivery columns."""
    return spark.read.schema(schemas.OFFER_UNITS_SCHEMA).parquet(path)


def read_category_mapping(spark: SparkSession, path: str) -> DataFrame:
    """The category mapping as (amenity, categories_json) rows."""
    return spark.read.schema(schemas.CATEGORY_MAPPING_SCHEMA).parquet(path)


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """A country lookup as (country, country_code) rows."""
    return spark.read.schema(schemas.COUNTRY_CODES_SCHEMA).parquet(path)


def read_currency_rates(spark: SparkSession, path: str) -> DataFrame:
    """Dollars per currency unit as (rate_date, currency, usd_per_unit) rows, one per quote."""
    return spark.read.schema(schemas.CURRENCY_RATES_SCHEMA).parquet(path)


def read_offer_properties(spark: SparkSession, path: str) -> DataFrame:
    """Which property an offer unit belongs to, as (unit_id, property_id) rows."""
    return spark.read.schema(schemas.OFFER_PROPERTIES_SCHEMA).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A folder of lodging tables stored as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def amenities(self) -> DataFrame:
        return read_amenity_feed(self.spark, self.path("lodging_amenities"))

    def listings(self) -> DataFrame:
        return read_listing_lines(self.spark, self.path("listing_lines"))

    def offers(self) -> DataFrame:
        return read_offer_units(self.spark, self.path("offer_units"))

    def mapping(self) -> DataFrame:
        return read_category_mapping(self.spark, self.path("amenity_categories"))

    def country_codes(self) -> DataFrame:
        return read_country_codes(self.spark, self.path("country_codes"))

    def legacy_country_codes(self) -> DataFrame:
        return read_country_codes(self.spark, self.path("country_codes_legacy"))

    def currency_rates(self) -> DataFrame:
        return read_currency_rates(self.spark, self.path("currency_rates"))

    def offer_properties(self) -> DataFrame:
        return read_offer_properties(self.spark, self.path("offer_properties"))
