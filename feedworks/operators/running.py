"""Running totals in key order, computed without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.numbers import floor_div
from feedworks.session import cut_lineage


def exact_sum(col):
    """Aggregate sum as ``decimal(38,0)``: partial sums beyond 64 bits do no harm."""
    return F.coalesce(F.sum(F.col(col).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")


def as_long(total):
    """A decimal total as a 64-bit integer; raises if it doesn't fit."""
    fits = total.between(F.lit(-2**63).cast("decimal(38,0)"), F.lit(2**63 - 1).cast("decimal(38,0)"))
    return F.when(~fits, F.raise_error(F.lit("running total overflows a 64-bit integer"))).otherwise(total.cast("long"))


def totals_from_blocks(blocks: DataFrame, series: str, block: str, total: str, v0: str,
                       k0: str, key: str = "key", fanout: int = 1024) -> DataFrame:
    """``(series, key, total)`` from per-block sums, the total as ``decimal(38,0)``.

    ``blocks`` holds one row per (series, block): the block's sum ``total``, and for blocks
    whose first key is present that key ``k0`` and its value ``v0``. The reported total at
    ``k0`` is the sum of all earlier blocks plus ``v0``. The prefix over blocks is two-level
    (superblocks of ``fanout`` blocks, then blocks within a superblock), so no single task sees
    a whole series.
    """
    b = blocks.withColumn("_sb", floor_div(block, fanout))
    earlier_supers = Window.partitionBy(series).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(series, "_sb").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(38,0)")
    supers = (b.groupBy(series, "_sb").agg(exact_sum(total).alias("_ss"))
              .select(series, "_sb", F.coalesce(F.sum("_ss").over(earlier_supers), none).alias("_before_sb")))
    return (b.withColumn("_before_b", F.coalesce(F.sum(F.col(total).cast("decimal(38,0)")).over(earlier_blocks), none))
            .where(F.col(k0).isNotNull())
            .join(supers, [series, "_sb"], "inner")
            .select(series, F.col(k0).alias(key),
                    (F.col("_before_sb") + F.col("_before_b") + F.col(v0)).cast("decimal(38,0)").alias("total")))


def running_total_at(df: DataFrame, series: str, key: str, value: str, every: int,
                     fanout: int = 1024) -> DataFrame:
    """``(series, key, total)`` for each present ``key`` with ``key % every == 0``, where
    ``total`` is the sum of ``value`` over all keys <= ``key`` in the series.

    ``df`` must hold one row per (series, key). Keys need not be consecutive. Only a reported
    total beyond 64 bits raises, whatever the order of the rows.

    Block sums over keys ``[b*every, (b+1)*every)`` come from one hash aggregate with
    map-side combine; :func:`totals_from_blocks` turns them into prefix totals.
    """
    if every <= 0:
        raise ValueError("every must be positive")
    is_report = F.pmod(F.col(key), F.lit(every)) == 0
    blocks = (df.groupBy(series, floor_div(key, every).alias("_b"))
              .agg(exact_sum(value).alias("_s"),
                   F.max(F.when(is_report, F.col(value))).alias("_v0"),
                   F.max(F.when(is_report, F.col(key))).alias("_k0")))
    # The block table (keys / every rows) feeds two branches of the prefix; saving it once to
    # the shared checkpoint folder keeps the facts from being scanned and shuffled twice.
    blocks = cut_lineage(blocks)
    totals = totals_from_blocks(blocks, series, "_b", "_s", "_v0", "_k0", key, fanout)
    return totals.withColumn("total", as_long(F.col("total")))
