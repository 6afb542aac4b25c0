"""What reports send through a shuffle or repeat for each amenity of a row."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from lodgeflow.functions import text
from lodgeflow.plans import property_state, reports, similarity
from lodgeflow.tables import catalog


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_change_log_shuffles_the_keys_of_a_record_once(spark, small_dir):
    lines = plan_lines(property_state.property_change_log(spark, small_dir))
    sent = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert sent
    assert not [line for line in sent if "keys_text" in line or "array_join" in line or "partial_max_by" in line]


def test_cooccurrence_collects_key_sets_once_for_pairs_and_single_keys(spark, small_dir):
    lines = plan_lines(similarity.amenity_cooccurrence(spark, small_dir))
    assert not [line for line in lines if "collect_set" in line or "collect_list" in line]


def test_key_frequency_trims_an_id_once_a_row(spark, small_dir):
    lines = plan_lines(reports.amenity_key_frequency(spark, small_dir))
    generate = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert not [line for line in lines[:generate] if "regexp_replace" in line]


def test_snake_keys_agree_with_the_key_of_one_name(spark):
    names = [" Coffee/tea - maker ", "a__b", "a_ _b", "__", "-x/", "Spa (on request) / pool", "(only)", "", "a (b) (c)-_d", "É  È", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(
        text.snake_key("name").alias("one"), text.snake_keys(F.array("name"))[0].alias("each"))
    assert [r["each"] for r in rows.collect()] == [r["one"] for r in rows.collect()]


def test_file_audit_groups_rows_by_a_digest_of_their_content(spark, small_dir):
    lines = plan_lines(reports.feed_file_audit(spark, small_dir))
    sent = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert sent
    assert not [line for line in sent if "propertyAmenities" in line or "unit_xml" in line or "line#" in line]


@pytest.mark.parametrize("together, several", [(1_000, True), (100_000, False)])
def test_many_rows_of_one_partition_value_are_written_by_several_tasks(spark, monkeypatch, tmp_path, together, several):
    monkeypatch.setattr(catalog, "ROWS_TOGETHER", together)
    table = f"test_rows_together_{together}"
    rows = spark.range(0, 10_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.lit("FR").alias("country_code"))
    catalog.recreate_table(spark, table, "name string, country_code string", str(tmp_path / "rows"), ["country_code"])
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = [spark.conf.get(size) for size in sizes]
    try:
        for size in sizes:
            spark.conf.set(size, "16KB")
        catalog.append_table(spark, rows, table, ["country_code"])
    finally:
        for size, value in zip(sizes, before):
            spark.conf.set(size, value)
    assert (len(list((tmp_path / "rows").glob("country_code=FR/*.parquet"))) > 1) == several
    assert catalog.read_table(spark, table).distinct().count() == 10_000
