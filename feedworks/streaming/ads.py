"""Clicks checked against the ads shown, and hourly delivery per advertiser, from daily log files.

The files of the ad log land in the order of the day in their name. That day is the streams' event
time: it tells how long a row may still matter, whatever times the rows themselves carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from feedworks.functions.numbers import plain_long
from feedworks.plans.visitors import UNKNOWN_VISITOR, millis_of
from feedworks.session import cut_lineage
from feedworks.sources.stored import append_table, read_stored, replace_partitions, replace_table
from feedworks.streaming.impressions import impression_stream
from feedworks.streaming.logs import MAX_BYTES
from feedworks.streaming.sinks import current_rows, merge_batch, run_until_done

DAY = 24 * 3600 * 1000
# Bounds the ids that one batch adds to the state, which forgets those of past days between batches.
PACING_BYTES = 256 << 20
CLICKS = "click_id string, advertiser_id int, clicked_at string, impression_id string"
PACING = "advertiser_id int, hour string, impressions bigint, clicks bigint, spend bigint, spend_today bigint"


def _dated(impressions: DataFrame) -> DataFrame:
    """``impressions`` with ``at`` (milliseconds since 1970, null if no real instant), ``filed`` (the
    file's day) and ``days_late``."""
    name = F.regexp_extract("source_file", r"(\d{8})", 1)
    filed = F.try_to_date(name, "yyyyMMdd")
    return impressions.withColumns({"at": millis_of(F.col("timestamp")), "filed": filed.cast("timestamp"),
                                    "file_day": F.unix_date(filed)}).withColumn(
        "days_late", F.col("file_day") - F.floor(F.col("at") / DAY))


def _set_aside(rows: DataFrame, usable: Column, state: str):
    """Copy the rows that are not usable to ``state/aside``."""
    return (rows.where(~F.coalesce(usable, F.lit(False))).drop("at", "filed", "file_day", "days_late")
            .writeStream.option("checkpointLocation", f"{state}/aside_checkpoint")
            .trigger(availableNow=True).start(path=f"{state}/aside", format="parquet"))


def checked_clicks(rows: DataFrame, window: int = DAY) -> DataFrame:
    """Each click in ``rows`` with the latest ad of its advertiser that the visitor was shown within
    ``window`` milliseconds before. A click of an unknown visitor is a group of its own."""
    who = F.when(F.col("visitor_id") == UNKNOWN_VISITOR, F.concat(F.lit("click "), "bid_id")).otherwise(
        F.concat(F.lit("visitor "), "visitor_id"))
    # At equal times ads come before clicks, and the ad with the smallest id last.
    so_far = Window.partitionBy("who", "advertiser_id").orderBy("at", "log_type", F.col("bid_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ad = F.last(F.when(F.col("log_type") == 1, F.struct("at", "bid_id")), ignorenulls=True).over(so_far)
    return rows.withColumn("who", who).withColumn("ad", ad).where("log_type = 2").select(
        F.col("bid_id").alias("click_id"), "advertiser_id", F.col("timestamp").alias("clicked_at"),
        F.when(F.col("ad.at") >= F.col("at") - window, F.col("ad.bid_id")).alias("impression_id"))


def run_click_check(spark: SparkSession, landing: str, state: str, schema: StructType, window: int = DAY,
                    latest_file: int = 1, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Process the files that have landed; return every click so far with the ad behind it, if any.

    A click is stored when it arrives, and again if an ad that arrives later fits better. Each batch
    leaves the rows that may still matter in one of two tables, for the next batch, which writes the
    other one; so a batch that runs twice finds what it found before. Rows without a real time, or
    filed more than ``latest_file`` days late, are copied to ``state/aside``."""
    log = impression_stream(spark, landing, schema, max_bytes)
    usable, click = F.col("days_late") <= latest_file, F.col("log_type") == 2
    known_ad = (F.col("log_type") == 1) & (F.col("visitor_id") != UNKNOWN_VISITOR)
    rows = _dated(log).where(usable & (click | known_ad)).select(
        "visitor_id", "advertiser_id", "log_type", "at", "bid_id", "timestamp", "file_day")

    def check(batch: DataFrame, batch_id: int) -> None:
        held = read_stored(batch.sparkSession, f"{state}/held_{(batch_id + 1) % 2}")
        if held is not None:
            batch = batch.unionByName(held.where(F.col("batch") == batch_id - 1).drop("batch"))
        batch = cut_lineage(batch)
        merge_batch(checked_clicks(batch, window), batch_id, f"{state}/clicks", ["click_id"],
                    part=F.substring("clicked_at", 1, 8).cast("int"))
        # Until a row can no longer be filed in time, an ad may meet a new click and a click a new ad.
        newest = batch.agg(F.max("file_day")).first()[0] or 0
        oldest = (newest - latest_file) * DAY
        recent = batch.where(F.col("at") >= F.when(click, F.lit(oldest)).otherwise(F.lit(oldest - window)))
        replace_table(recent.withColumn("batch", F.lit(batch_id).cast("long")), f"{state}/held_{batch_id % 2}")

    run_until_done(rows.writeStream.foreachBatch(check).option("checkpointLocation", f"{state}/checkpoint")
                   .trigger(availableNow=True).start())
    run_until_done(_set_aside(_dated(log), usable, state))
    return current_rows(spark, f"{state}/clicks", StructType.fromDDL(CLICKS))


def run_ad_pacing(spark: SparkSession, landing: str, state: str, schema: StructType) -> DataFrame:
    """Process the daily files that have landed; return the hours published so far.

    A row filed after its own day is too late: it is copied to ``state/aside``, like one without a real
    time. So once a day's file has been read, the day's hours are final. Then they are published, each
    once, as a partition of ``state/hours``. Copies of a row (equal ``bid_id``) count once.
    """
    log = impression_stream(spark, landing, schema, PACING_BYTES)
    usable = F.col("days_late") <= 0
    once = _dated(log).where(usable).withWatermark("filed", "1 day").dropDuplicates(["bid_id", "filed"])

    def count(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int"))
        hour = F.concat(day.cast("string"), F.lit(" "), F.substring("timestamp", 9, 2))
        shown = F.col("log_type") == 1
        counts = batch.groupBy("advertiser_id", hour.alias("hour"), day.alias("day")).agg(
            F.count(F.when(shown, 1)).alias("impressions"), F.count(F.when(F.col("log_type") == 2, 1)).alias("clicks"),
            F.sum(F.when(shown, plain_long(F.col("paying_price")))).alias("spend"), F.max("file_day").alias("file_day"))
        # A batch that runs twice replaces its own counts.
        replace_partitions(counts.withColumn("batch", F.lit(batch_id)), f"{state}/counts", ["batch"])

    run_until_done(once.writeStream.foreachBatch(count).option("checkpointLocation", f"{state}/checkpoint")
                   .trigger(availableNow=True).start())
    run_until_done(_set_aside(_dated(log), usable, state))
    publish_hours(spark, state)
    hours = read_stored(spark, f"{state}/hours")
    return spark.createDataFrame([], PACING) if hours is None else hours.select(*StructType.fromDDL(PACING).names)


def publish_hours(spark: SparkSession, state: str) -> None:
    """Publish the hours of all days that are final and not published yet, with the spend of the day so far."""
    counts = read_stored(spark, f"{state}/counts")
    if counts is None:
        return
    newest = counts.agg(F.max("file_day")).first()[0]
    ready = counts.where(F.unix_date("day") <= newest)
    published = read_stored(spark, f"{state}/hours")
    if published is not None:
        ready = ready.join(published.select("day").distinct(), "day", "left_anti")
    so_far = Window.partitionBy("advertiser_id", "day").orderBy("hour")
    hours = ready.groupBy("advertiser_id", "day", "hour").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("impressions", "clicks", "spend")))
    append_table(cut_lineage(hours.withColumn("spend_today", F.sum("spend").over(so_far))), f"{state}/hours", ["day"])
