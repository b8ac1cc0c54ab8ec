"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; a component is named by its smallest id.

    Every pass joins each id's neighbours to the smallest id known around it, first the larger
    neighbours and then the smaller ones, until the links form stars. The number of passes grows
    with the logarithm of a component's size. Links with a null end and links of an id to itself
    connect nothing.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.where("m < u").select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                                  .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                      .where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.countDistinct("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
