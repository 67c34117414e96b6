"""Session settings the jobs rely on, and the shared working folder.

Jobs set only what their results depend on: UTC as the session time zone (so
timestamps render the same everywhere) and microsecond Parquet timestamps
(Spark's default is the legacy INT96).  Intermediate data that must outlive a
task goes to the checkpoint folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all machines must share.

    Spark sets it from ``spark.checkpoint.dir``.  A session on this machine
    alone that has none gets a fresh local folder; a cluster session fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[[^-]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundflow-checkpoint-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in a new folder under the checkpoint folder.

    Steps that read it do not repeat the work behind it, and joins with it can
    be split where keys are skewed.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
