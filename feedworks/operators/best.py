"""Best value per group across a few competing columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_of_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    label: str = "label", value: str = "value", ties: str = "first") -> DataFrame:
    """Per group of ``keys``, the highest value found in any of ``columns`` and which column won.

    ``columns`` are listed in order of preference: with ``ties='first'`` an equal value goes to
    the earliest column, giving one row per group; ``ties='all'`` gives a row for every column
    that reaches the highest value. Nulls never win.

    The rows stay wide until after the aggregation: one hash aggregate of plain ``max`` per
    column, combined map-side, so a group's rows never meet in one place and no sort is needed.
    """
    maxima = df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
    top = F.greatest(*[F.col(c) for c in columns])
    if ties == "first":
        winner = None
        for c in columns:
            cond = F.col(c) == top
            winner = F.when(cond, F.lit(c)) if winner is None else winner.when(cond, F.lit(c))
        return (maxima.where(top.isNotNull())
                .select(*keys, winner.alias(label), top.alias(value)))
    if ties == "all":
        long = maxima.withColumn("_top", top).unpivot(
            [*keys, "_top"], list(columns), label, value)
        return long.where(F.col(value) == F.col("_top")).drop("_top")
    raise ValueError("ties must be 'first' or 'all'")


def rank_winners(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Rows whose ``score`` equals the highest in their group of ``keys`` (every tied winner).

    Meant for aggregated input with few rows per group (for example counts per group and
    label): a window maximum partitioned by the keys, one shuffle and no self-join.
    """
    best = F.max(score).over(Window.partitionBy(*keys))
    return df.withColumn("_best", best).where(F.col(score) == F.col("_best")).drop("_best")


def best_of_rows(df: DataFrame, keys: Sequence[str], label: str, value: str,
                 preference: Sequence[str]) -> DataFrame:
    """Per group of ``keys``, the row with the highest ``value``; an equal value goes to the
    ``label`` listed first in ``preference``. Rows whose label is not listed are ignored.

    The long rows are folded into one maximum per label (a hash aggregate with map-side
    combine) and then decided as in :func:`best_of_columns`.
    """
    wide = df.groupBy(*keys).agg(*[
        F.max(F.when(F.col(label) == p, F.col(value))).alias(p) for p in preference])
    return best_of_columns(wide, keys, preference, label=label, value=value, ties="first")
