"""Jobs write only to fresh folders and never drop a managed table."""

from __future__ import annotations

import pytest

from lodgeflow.session import checkpoint_root, fresh_dir
from lodgeflow.tables.catalog import drop_external_table, recreate_table


def test_fresh_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_managed_tables_are_never_dropped(spark):
    name = "test_managed_guard"
    spark.range(3).write.mode("overwrite").saveAsTable(name)
    try:
        with pytest.raises(ValueError):
            recreate_table(spark, name, "id bigint", fresh_dir(spark, name))
        with pytest.raises(ValueError):
            drop_external_table(spark, name)
        assert spark.table(name).count() == 3
    finally:
        # The test made this managed table in its temporary warehouse; remove it.
        spark.sql(f"DROP TABLE {name}")


def test_table_names_are_checked(spark):
    with pytest.raises(ValueError):
        drop_external_table(spark, "x; DROP TABLE y")
