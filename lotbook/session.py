"""Spark session settings the operators rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every session running lotbook needs: UTC business days, adaptive
# execution for skewed keys and small shuffles, and half-away-from-zero
# decimal arithmetic that raises instead of silently overflowing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_required_conf(spark: SparkSession) -> None:
    """Set the settings lotbook relies on in a session made elsewhere (all are runtime settings)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "lotbook") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints that the driver and all executors share.

    It is the cluster's ``spark.checkpoint.dir``, or one the caller has set on
    the Spark context. Only a local session without either gets a temporary
    folder, once; elsewhere executors would not see it.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="lotbook-ckpt-"))
    return configured or context.getCheckpointDir()
