"""Where jobs keep the tables, checkpoints and staging folders they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can reach it and a lost executor's work can be redone.
A machine-local folder is only chosen for a local-mode session that names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none.

    On a cluster the folder must be configured; in local mode (tests) a fresh
    temporary folder is set as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgeflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lodgeflow/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: later jobs reread the files, also after executors
    are lost, instead of computing the frame again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
