"""Bounded-memory frequency estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_heavy_hitters(df: DataFrame, key: str, n: int, tracked: int = 10_000,
                         name: str = "n_approx") -> DataFrame:
    """Approximate ``n`` most frequent values of ``key`` with estimated counts.

    Uses Spark's frequent-items sketch (``approx_top_k``): each task keeps at most ``tracked``
    counters, sketches merge map-side, and the estimate of any count is off by a small
    fraction of the row total (about 3.5 / ``tracked``), whatever the data volume.
    """
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {int(n)}, {int(tracked)})").alias("_top"))
    return (top.select(F.explode("_top").alias("_e"))
            .select(F.col("_e.item").alias(key), F.col("_e.count").cast("long").alias(name)))
