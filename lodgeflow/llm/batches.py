"""How many texts Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_AT_ONCE = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let this session send Python at most ``TEXTS_AT_ONCE`` rows at a time from now on.

    Spark's default of 10,000 suits numbers; as many texts can fill the memory
    of a small executor.  A session that is set to fewer rows keeps its setting.
    """
    if not 0 < int(spark.conf.get(_SETTING)) <= TEXTS_AT_ONCE:
        spark.conf.set(_SETTING, str(TEXTS_AT_ONCE))
