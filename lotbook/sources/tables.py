"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotbook.sources.documents import PARTS, part
from lotbook.sources.schemas import SCHEMAS


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """A table of no rows with the given schema, planned on the JVM side (so the optimizer can
    prune what only joins with it) rather than built from an empty local list."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(ddl)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one folder.

    ``tables.lots`` reads ``<root>/lots.parquet``. A table without a file of its
    own may be part of another one (see :mod:`lotbook.sources.documents`); what
    the folder does not hold at all, and whose schema is declared, reads as an
    empty frame so jobs that merely consult it still run.
    Column pruning and filters reach the Parquet scan because nothing here
    materialises a table. Opening a folder applies the session settings the
    jobs rely on (UTC business days, ANSI arithmetic, adaptive execution).
    """

    def __init__(self, spark: SparkSession, root: str):
        from lotbook.session import apply_required_conf

        apply_required_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Whether the folder holds the table, on its own or as part of another one."""
        return self._has_file(name) or (name in PARTS and self.has(PARTS[name][0]))

    def _has_file(self, name: str) -> bool:
        return self.exists(self.path(name))

    def exists(self, path: str) -> bool:
        """Whether there is such a file or folder; what keeps a remote path from being looked up is raised."""
        if "://" in path:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
        return os.path.exists(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self._has_file(name):
                self._cache[name] = self.spark.read.parquet(self.path(name))
            elif name in PARTS and self.has(PARTS[name][0]):
                self._cache[name] = part(self.get(PARTS[name][0]), name)
            elif name in SCHEMAS:
                self._cache[name] = empty_table(self.spark, SCHEMAS[name])
            else:
                raise FileNotFoundError(self.path(name))
        return self._cache[name]


class Overlay(Tables):
    """A folder of tables with some tables replaced by given frames (a micro-batch's demand,
    the lots as the previous batch left them)."""

    def __init__(self, base: Tables, **frames: DataFrame):
        super().__init__(base.spark, base.root)
        self._frames = frames

    def has(self, name: str) -> bool:
        return name in self._frames or super().has(name)

    def get(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return super().get(name)
