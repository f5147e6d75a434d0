"""Bids far above a motel's usual price, found before money is spent on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.functions.dates import hour_text
from feedworks.plans.bids import bids_in_eur_detail, parsed_bids
from feedworks.sources.tables import read_table

PAST_HOURS = 168


def bid_price_jumps(parsed: DataFrame, rates: DataFrame, past_hours: int = PAST_HOURS, least_hours: int = 3,
                    factor: int = 2) -> DataFrame:
    """Prices of at least ``factor`` times the mean over the ``past_hours`` clock hours before.

    The highest price per motel, market and hour counts. Hours without a price are left out of the
    mean, and ``least_hours`` must have one. Prices are compared as decimals, so exactly ``factor``
    times counts; those beyond 25 digits are compared as doubles. The window sees one row per hour,
    which the calendar bounds.
    """
    hourly = bids_in_eur_detail(parsed, rates).groupBy("motel_id", "losa", "hour").agg(F.max("price").alias("price"))
    at = F.datediff(F.to_date("hour"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour")
    before = Window.partitionBy("motel_id", "losa").orderBy("at").rangeBetween(-past_hours, -1)
    compared = hourly.withColumns({"at": at.cast("long"), "exact": F.col("price").try_cast("decimal(28,3)")}).select(
        "*", F.count("price").over(before).alias("n_hours"), F.sum("price").over(before).alias("total"),
        F.count("exact").over(before).alias("n_exact"), F.sum("exact").over(before).alias("exact_total"))
    all_exact = F.col("exact").isNotNull() & (F.col("n_exact") == F.col("n_hours"))
    jumps = F.when(all_exact, F.col("exact") * F.col("n_hours") >= factor * F.col("exact_total")).otherwise(
        F.col("price") * F.col("n_hours") >= factor * F.col("total"))
    total = F.when(all_exact, F.col("exact_total").cast("double")).otherwise(F.col("total"))
    return compared.where((F.col("n_hours") >= least_hours) & jumps).select(
        "motel_id", "losa", hour_text(F.col("hour")).alias("bid_date"), "price",
        (total / F.col("n_hours")).alias("usual_price"), "n_hours")


def bid_price_jumps_job(spark: SparkSession, tables: str) -> DataFrame:
    return bid_price_jumps(parsed_bids(read_table(spark, tables, "bid_lines")), read_table(spark, tables, "exchange_rates"))
