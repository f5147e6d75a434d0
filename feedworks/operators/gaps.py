"""Runs of whole numbers that a series lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.session import cut_lineage


def missing_runs(keys: DataFrame, group: str, key: str) -> DataFrame:
    """``(group, first_key, last_key, n)``: the longest runs of numbers from 0 to the greatest
    ``key`` of each group that no row holds. Negative and null keys are ignored.

    Neighbours are compared within blocks of 2**16 numbers. Each block then counts as one span, and
    spans are compared within blocks of 2**16 blocks, and so on: no task sorts more than 65,536
    rows of a group, however many keys it has and however far apart they lie.
    """
    spans = keys.where(F.col(key) >= 0).select(
        group, F.col(key).alias("low"), F.col(key).alias("high")).distinct()
    runs = []
    for bits in (16, 32, 48, 63):
        block = Window.partitionBy(group, F.shiftright("low", bits))
        compared = spans.select(group, "low", F.lag("high").over(block.orderBy("low")).alias("before"),
                                F.max("high").over(block).alias("top"))
        edges = cut_lineage(compared.where("before is null or low > before + 1"))
        runs.append(edges.where("before is not null").select(
            group, (F.col("before") + 1).alias("first_key"), (F.col("low") - 1).alias("last_key")))
        spans = edges.where("before is null").select(group, "low", F.col("top").alias("high"))
    found = spans.where("low > 0").select(
        group, F.lit(0).cast("long").alias("first_key"), (F.col("low") - 1).alias("last_key"))
    for part in runs:
        found = found.unionByName(part)
    return found.withColumn("n", F.col("last_key") - F.col("first_key") + 1)
