"""Reconciling two tables as multisets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 100_000


def multiset_diff(left: DataFrame, right: DataFrame, columns: Sequence[str],
                  left_label: str = "left", right_label: str = "right",
                  side: str = "side") -> DataFrame:
    """Rows found more often on one side: a row seen ``a`` times left and ``b`` times right
    appears ``a-b`` times labelled ``left_label`` or ``b-a`` times labelled ``right_label``.

    Null equals null. One shuffle: both sides are tagged +1/-1 and summed per distinct row
    (combined map-side). Surplus copies are emitted in chunks spread over tasks, so a row
    repeated a billion times does not fall to a single task.
    """
    cols = list(columns)
    tagged = (left.select(*cols, F.lit(1).alias("_d"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_d"))))
    return net_difference(tagged, cols, "_d", left_label, right_label, side)


def net_difference(signed: DataFrame, columns: Sequence[str], sign: str,
                   left_label: str = "left", right_label: str = "right",
                   side: str = "side") -> DataFrame:
    """Rows with a net count: ``signed`` holds rows tagged +1 (left) or -1 (right) in column
    ``sign``; each distinct row appears |net| times, labelled by the side in surplus."""
    cols = list(columns)
    net = signed.groupBy(*cols).agg(F.sum(sign).alias("_d")).where(F.col("_d") != 0)
    chunks = net.select(
        *cols, F.when(F.col("_d") > 0, F.lit(left_label)).otherwise(F.lit(right_label)).alias(side),
        F.abs("_d").alias("_n"))
    chunks = chunks.select(*cols, side, F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / _CHUNK))).alias("_c"), "_n")
    rows = chunks.select(*cols, side, F.explode(F.sequence(
        F.col("_c") * _CHUNK + 1, F.least(F.col("_n"), (F.col("_c") + 1) * _CHUNK))).alias("_i"))
    return rows.select(side, *cols)
