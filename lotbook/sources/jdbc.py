"""Parallel extract from, and load into, the back-office relational database over JDBC.

Master and document tables are read in ``partitions`` parallel range scans
on a numeric split column (one connection per task, each reading one range),
and written as Parquet, one folder per table. Results load back with batched
inserts from every partition at once. The JDBC driver of the database must
be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Lowest and highest value of the split column, read with one pushed-down query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def extract_table(spark: SparkSession, url: str, table: str, split_column: str | None = None,
                  partitions: int = 16, properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """One table as a DataFrame read in parallel ranges of ``split_column`` (one range without it)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if not split_column:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = split_bounds(spark, url, table, split_column, props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)


def extract_to_parquet(spark: SparkSession, url: str, tables: dict[str, str | None], out_dir: str,
                       partitions: int = 16, properties: dict | None = None) -> None:
    """Extract each table (name -> split column or None) into ``out_dir/<name>.parquet``, replacing it."""
    for name, column in tables.items():
        df = extract_table(spark, url, name, column, partitions, properties)
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


def load_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batch_size: int = 10000, partitions: int | None = None) -> None:
    """Write a result into a database table with batched inserts from ``partitions`` tasks at most."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)
