"""Marketplace API responses: a JSON envelope around a body that lists failed SKUs.

A response carries the command, signature, source, ticket, timestamp,
version and encryption of the call, and a body with an error number and
lists of failed and succeeded SKUs. ``version`` arrives as a string ("3")
although it is a number, so it is parsed as text and cast after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "cmd string, sign string, source string, ticket string, timestamp bigint, version string, encrypt string, "
    "body struct<errno: int, error: struct<failed_list: array<struct<error_no: int, error_msg: string, "
    "sku_id: string>>, success_list: array<string>>, data: string>")

ENVELOPE_COLUMNS = ["cmd", "sign", "source", "ticket", "timestamp", "version", "encrypt", "errno"]
FAILURE_COLUMNS = ["error_no", "error_msg", "sku_id"]


def flatten_responses(responses: DataFrame, json_col: str = "response", keep: list[str] | None = None) -> DataFrame:
    """Envelope columns plus one row per failed SKU (one row with null SKU fields when none failed).

    ``keep`` names columns of ``responses`` to carry along (a response id).
    A response that is not valid JSON keeps its row with null fields.
    """
    keep = keep or []
    p = responses.select(*keep, F.from_json(F.col(json_col), RESPONSE_SCHEMA).alias("_r"))
    x = p.select(*keep, "_r.cmd", "_r.sign", "_r.source", "_r.ticket", "_r.timestamp",
                 F.expr("try_cast(_r.version AS INT)").alias("version"), "_r.encrypt",
                 F.col("_r.body.errno").alias("errno"),
                 F.explode_outer("_r.body.error.failed_list").alias("_f"))
    return x.select(*keep, *ENVELOPE_COLUMNS, "_f.error_no", "_f.error_msg", "_f.sku_id")
