"""Sites compared by the visitors that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.plans.visitors import UNKNOWN_VISITOR
from feedworks.session import cut_lineage
from feedworks.sources.tables import read_table

BUSY_SITES = 128
_BITS = 64


def _visitor_sets(audience: DataFrame, busy_sites: int) -> DataFrame:
    """``audience`` as (bundle, site, seen): a bundle is one visitor, or up to 64 busy ones, and
    ``seen`` has a bit for each of its visitors that saw the site."""
    per_visitor = audience.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n_sites"))
    busy = cut_lineage(per_visitor.where(F.col("n_sites") > busy_sites).select("visitor_id"))
    parts = busy.count() // (1 << 16) + 1
    # Busy visitors are numbered within parts of bounded size; 64 neighbours share a bundle.
    part = F.pmod(F.xxhash64("visitor_id"), F.lit(parts))
    number = F.row_number().over(Window.partitionBy("part").orderBy("visitor_id")) - 1
    numbered = busy.withColumn("part", part).withColumn("number", number).select(
        "visitor_id", F.struct("part", F.floor(F.col("number") / _BITS).alias("of")).alias("shared"),
        F.expr(f"shiftleft(1L, number % {_BITS})").alias("bit"))
    rows = audience.join(numbered, "visitor_id", "left")
    single = rows.where("bit is null").select(F.col("visitor_id").alias("bundle"), "site", F.lit(1).cast("long").alias("seen"))
    bundled = rows.where("bit is not null").groupBy("shared", "site").agg(F.bit_or("bit").alias("seen")).select(
        F.concat_ws(" ", F.lit("busy"), "shared.part", "shared.of").alias("bundle"), "site", "seen")
    return single.withColumn("busy", F.lit(False)).unionByName(bundled.withColumn("busy", F.lit(True)))


def similar_sites(impressions: DataFrame, most: int = 5, busy_sites: int = BUSY_SITES) -> DataFrame:
    """For each site, the ``most`` others with the highest share of common visitors (Jaccard).

    Every known visitor counts. A visitor of n sites links n * (n - 1) / 2 pairs of them, so visitors
    with more than ``busy_sites`` are compared 64 at a time, as bits of one number. Pair counts are
    combined before they are shuffled.
    """
    audience = cut_lineage(impressions.where((F.col("log_type") == 1) & (F.col("visitor_id") != UNKNOWN_VISITOR)).select(
        "visitor_id", F.col("domain").alias("site")).distinct())
    sizes = audience.groupBy("site").agg(F.count(F.lit(1)).alias("visitors"))
    sets = cut_lineage(_visitor_sets(audience, busy_sites))
    a, b = sets.alias("a"), sets.alias("b")
    pairs = a.join(b, (F.col("a.bundle") == F.col("b.bundle")) & (F.col("a.busy") == F.col("b.busy"))
                   & (F.col("a.site") < F.col("b.site"))).groupBy(
        F.col("a.site").alias("one"), F.col("b.site").alias("two")).agg(
        F.sum(F.bit_count(F.col("a.seen").bitwiseAND(F.col("b.seen")))).alias("shared")).where("shared > 0")
    compared = (pairs.join(sizes.select(F.col("site").alias("one"), F.col("visitors").alias("n_one")), "one")
                .join(sizes.select(F.col("site").alias("two"), F.col("visitors").alias("n_two")), "two")
                .withColumn("similarity", F.col("shared") / (F.col("n_one") + F.col("n_two") - F.col("shared"))))
    both = compared.select(F.explode(F.array(*[F.struct(F.col(x).alias("site"), F.col(y).alias("similar_site"))
                                               for x, y in (("one", "two"), ("two", "one"))])).alias("ends"),
                           "shared", "similarity").select("ends.*", "shared", "similarity")
    place = F.row_number().over(Window.partitionBy("site").orderBy(F.desc("similarity"), "similar_site"))
    return both.withColumn("position", place).where(F.col("position") <= most).select(
        "site", "position", "similar_site", "shared", "similarity")


def similar_sites_job(spark: SparkSession, tables: str) -> DataFrame:
    return similar_sites(read_table(spark, tables, "impressions"))
