"""Running totals per group that stay balanced when one group holds most rows.

A window partitioned by the group puts a whole group into one task. Here the
rows are range partitioned on (group, order) instead, so a hot group is cut
into consecutive pieces on several tasks. Each piece is summed locally
(a window on (piece, group), still JVM code), and a piece that continues a
group from earlier partitions adds the totals carried from them. A group can
only continue into the next piece that holds rows, so the carry table has at
most one row per partition: a proven bound that makes it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sums(df: DataFrame, group: list[str], order: list[Column], sums: dict[str, Column],
                partitions: int | None = None) -> DataFrame:
    """Add, per ``group`` in ``order``, the running total of each ``sums`` value up to the row.

    ``order`` must be total within a group (end it with a unique column) so
    the totals are deterministic. Output columns are named as the keys of
    ``sums``, inclusive of the row itself.
    """
    from lotbook.session import ensure_checkpoint_dir

    n = _partitions(df, partitions)
    vals = {f"_v_{k}": v for k, v in sums.items()}
    x = df.withColumns(vals)
    # Range bounds come from a sample, which can differ between two evaluations of the same input.
    # The piece of each row feeds both the local sums and the carry, so it is fixed once, in the
    # shared checkpoint folder (which also cuts the lineage a lost task would replay).
    ensure_checkpoint_dir(df.sparkSession)
    ranged = x.repartitionByRange(n, *[F.col(g) for g in group], *order).withColumn(
        "_piece", F.spark_partition_id()).checkpoint()
    w = (Window.partitionBy("_piece", *group).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({k: F.sum(f"_v_{k}").over(w) for k in sums})
    # Total of every group within each piece; the last group of a piece may go on in the next.
    pieces = local.groupBy("_piece", *group).agg(*[F.sum(f"_v_{k}").alias(k) for k in sums])
    last = pieces.groupBy("_piece").agg(
        F.max_by(F.struct(*group, *sums.keys()), F.struct(*group)).alias("_b")).select("_piece", "_b.*")
    # A group goes on in the next piece that holds rows, which need not be the next partition id:
    # range partitions can be empty. Pieces are at most one per partition, so one window orders them.
    last = last.withColumn("_next", F.lead("_piece").over(Window.orderBy("_piece")))
    carry_w = (Window.partitionBy(*group).orderBy("_piece")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = last.select(F.col("_next").alias("_c_piece"),
                        *[F.col(g).alias(f"_cg_{g}") for g in group],
                        *[F.sum(k).over(carry_w).alias(f"_c_{k}") for k in sums])
    on = F.col("_piece").eqNullSafe(F.col("_c_piece"))
    for g in group:
        on = on & F.col(g).eqNullSafe(F.col(f"_cg_{g}"))
    joined = local.join(F.broadcast(carry), on, "left")
    keep = [c for c in local.columns if c not in sums and not c.startswith("_v_") and c != "_piece"]
    return joined.select(*keep, *[(F.col(k) + F.coalesce(F.col(f"_c_{k}"), F.lit(0))).alias(k)
                                  for k in sums])
