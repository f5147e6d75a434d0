"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node in ``links``.

    ``links`` has two columns of node numbers; direction, repeats and loops don't matter. Each
    round links a node's neighbours to the smallest of them and moves it one step nearer to the
    root, so long chains halve. Nothing but the number of open links reaches the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    while True:
        links = stored(links, "links")
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        above = lowest.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        moved = lowest.join(above, "low", "left").select("node", "low", F.coalesce("lower", "low").alias("root"))
        moved = stored(moved, "roots")
        hooked = links.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        if moved.where("root != low").isEmpty() and hooked.isEmpty():
            roots = moved.select("node", "root")
            return roots.union(roots.select(F.col("root").alias("node"), "root")).distinct()
        links = moved.select("node", "root").union(hooked).distinct()
