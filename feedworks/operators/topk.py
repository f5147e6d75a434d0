"""Top-k selection and frequency ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``, which should break every tie.

    Planned as a per-partition top-k followed by a merge of k rows per partition
    (``TakeOrderedAndProject``), so no full sort or single-task shuffle of the data happens.
    """
    return df.orderBy(*order).limit(k)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key combination; map-side partial counts keep hot keys cheap."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_frequent(df: DataFrame, key: str, n: int, name: str = "n") -> DataFrame:
    """The ``n`` most frequent values of ``key`` with their counts; ties by key ascending.

    Returns fewer rows when there are fewer keys.
    """
    counts = count_by(df, [key], name)
    return top_k(counts, n, [F.col(name).desc(), F.col(key).asc()])


def ranked_line(top: DataFrame, key: str, name: str = "n", sep: str = "\t") -> DataFrame:
    """One row ``(value)``: the keys of a small ranked result in rank order, ``sep`` after each.

    Meant for the output of :func:`top_k`; the rows are gathered in one aggregate, so the
    input must be bounded (k rows).
    """
    ranked = F.array_sort(F.collect_list(F.struct(F.col(name).alias("n"), F.col(key).alias("k"))),
                          lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
                          .when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))
    keys = F.transform(ranked, lambda s: F.concat(s["k"], F.lit(sep)))
    return top.agg(F.array_join(keys, "").alias("value"))
