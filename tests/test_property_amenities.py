"""The categorised property rows and their load."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_for

from lodgeflow.plans.property_amenities import (CATEGORISED_PROPERTY_ROWS_SQL,
                                                property_amenities,
                                                property_amenities_load)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rows_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(property_amenities(spark, path), duck_for(path),
                     CATEGORISED_PROPERTY_ROWS_SQL)


def test_load_reads_back_every_row(spark, small_dir):
    out = property_amenities_load(spark, small_dir, table="test_property_amenities")
    assert out.count() == spark.read.parquet(f"{small_dir}/lodging_amenities.parquet").count()
    plan = out.where("country_code = 'FR'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "country_code" in plan
