"""What single visitors did in the ad log: their visits, how often ads reached them, and the ads
that their conversions are credited to.

Rows that share a ``bid_id`` are copies and count once. The visitor id 'null' stands for visitors
that are not known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.sources.tables import read_table

UNKNOWN_VISITOR = "null"
PAUSE_MILLIS = 30 * 60 * 1000
_INSTANT = r"^\d{8}([01]\d|2[0-3])[0-5]\d[0-5]\d{4}\z"


def _once(impressions: DataFrame, *columns: str) -> DataFrame:
    return impressions.select("bid_id", *columns).distinct()


def _known() -> F.Column:
    return F.col("visitor_id") != UNKNOWN_VISITOR


def millis_of(stamp: F.Column) -> F.Column:
    """Milliseconds since 1970 of 'yyyyMMddHHmmssSSS' text without any time zone; null if it is
    no real instant."""
    def part(at: int, size: int) -> F.Column:
        return F.substring(stamp, at, size).try_cast("long")

    day = F.unix_date(F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd")).cast("long")
    return F.when(F.regexp_like(stamp, F.lit(_INSTANT)),
                  ((day * 24 + part(9, 2)) * 60 + part(11, 2)) * 60_000 + part(13, 5))


def visitor_sessions(impressions: DataFrame, pause_millis: int = PAUSE_MILLIS) -> DataFrame:
    """Visits of known visitors: rows that each come at most ``pause_millis`` after the one before.

    Rows within one slot as long as the pause always belong together, so they are counted per slot
    first. Only slots are then put in order, and the calendar bounds their number per visitor.
    """
    rows = _once(impressions, "visitor_id", "timestamp", "log_type").where(_known()).withColumn(
        "at", millis_of(F.col("timestamp"))).where(F.col("at").isNotNull())
    stamp = F.col("timestamp").cast("long")
    slots = rows.groupBy("visitor_id", F.floor(F.col("at") / pause_millis).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.min(stamp).alias("started"), F.max(stamp).alias("ended"),
        *[F.count_if(F.col("log_type") == kind).alias(name)
          for kind, name in ((1, "impressions"), (2, "clicks"), (3, "conversions"))])
    in_order = Window.partitionBy("visitor_id").orderBy("slot")
    after_pause = (F.col("first") - F.lag("last").over(in_order) > pause_millis).cast("int")
    return (slots.withColumn("new", F.coalesce(after_pause, F.lit(1)))
            .withColumn("session", F.sum("new").over(in_order))
            .groupBy("visitor_id", "session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 *[F.sum(name).alias(name) for name in ("impressions", "clicks", "conversions")])
            .select("visitor_id", *[F.lpad(F.col(c).cast("string"), 17, "0").alias(f"{c}_at") for c in ("started", "ended")],
                    "impressions", "clicks", "conversions"))


def reach_frequency(impressions: DataFrame) -> DataFrame:
    """Per advertiser, the known visitors that saw its ads exactly ``frequency`` times, and those
    of them that clicked."""
    per_visitor = _once(impressions, "visitor_id", "advertiser_id", "log_type").where(_known()).groupBy(
        "visitor_id", "advertiser_id").agg(F.count_if(F.col("log_type") == 1).alias("frequency"),
                                           F.count_if(F.col("log_type") == 2).alias("clicks"))
    return per_visitor.where(F.col("frequency") > 0).groupBy("advertiser_id", "frequency").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("clicks") > 0).alias("clickers"))


def conversion_attribution(impressions: DataFrame) -> DataFrame:
    """Each conversion with the last impression or click that the visitor had from the advertiser.

    Only strictly earlier ones count; of equally late ones a click wins, then the smallest bid id.
    Rows are put in order within an hour, and the last touch of earlier hours is carried in from a
    table with one row per hour, so a busy visitor's log is never sorted as a whole.
    """
    pair = ["visitor_id", "advertiser_id"]
    rows = _once(impressions, *pair, "timestamp", "log_type", "creative_id").where(
        (F.col("log_type") == 3) | (F.col("log_type").isin(1, 2) & _known()))
    # Conversions come first among equal timestamps, so that they see earlier touches only.
    in_hour = Window.partitionBy(*pair, "hour").orderBy(
        "timestamp", F.col("log_type") % 3, F.col("bid_id").desc())
    touch = F.when(F.col("log_type") != 3, F.struct("bid_id", "log_type", "timestamp", "creative_id"))
    seen = (rows.withColumn("hour", F.substring("timestamp", 1, 10)).withColumn("touch", touch)
            .withColumn("latest", F.last("touch", True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("place", F.row_number().over(in_hour)))
    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (seen.groupBy(*pair, "hour").agg(F.max_by("latest", "place").alias("left"))
             .select(*pair, "hour", F.last("left", True).over(earlier).alias("carried")))
    credited = seen.where(F.col("log_type") == 3).join(hours, [*pair, "hour"], "left").withColumn(
        "credit", F.coalesce("latest", "carried"))
    return credited.select(
        F.col("bid_id").alias("conversion_id"), "advertiser_id", F.col("timestamp").alias("converted_at"),
        F.col("credit.bid_id").alias("touch_id"),
        F.when(F.col("credit.log_type") == 2, "click").when(F.col("credit.log_type") == 1, "impression").alias("touch_type"),
        F.col("credit.timestamp").alias("touched_at"), F.col("credit.creative_id").alias("creative_id"))


# ---------------------------------------------------------------------------------- jobs

def visitor_sessions_job(spark: SparkSession, tables: str) -> DataFrame:
    return visitor_sessions(read_table(spark, tables, "impressions"))


def reach_frequency_job(spark: SparkSession, tables: str) -> DataFrame:
    return reach_frequency(read_table(spark, tables, "impressions"))


def conversion_attribution_job(spark: SparkSession, tables: str) -> DataFrame:
    return conversion_attribution(read_table(spark, tables, "impressions"))
