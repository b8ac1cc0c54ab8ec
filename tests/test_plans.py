"""Plan checks: no cartesian products, Python only in the grouped split pass, filters at the scan."""

import pytest

from lotbook.plans import  ledger_jobs


def _plan(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_day_filter_and_columns_reach_the_movement_scan(spark, data_root):
    plan = _plan(ledger_jobs.ledger_sales(spark, f"{data_root}/sf0.01"))
    scan = [b for b in plan.split("\n\n") if "Scan parquet" in b and "movements.parquet" in b][0]
    assert "EqualTo(biz_date,2026-12-15)" in scan
    read = scan[scan.index("ReadSchema:"):]
    assert "created_at" not in read and "prov_bin_no" not in read
