"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder's path under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder of its own; on a
    cluster, where executors do not see such a folder, the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="lotbook-text-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/lotbook-text-{uuid.uuid4().hex}"


def saved(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """The rows written once as Parquet and read back: computed once, and safe from lost executors."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """A saved table of short rows, marked for broadcast if it holds few of them; otherwise joined by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
