"""Bid reports maintained continuously as bid files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import hour_text
from feedworks.operators.best import best_of_columns
from feedworks.plans.bids import (MARKET_PREFERENCE, MARKETS, bid_error_counts,
                                  converted_wide, motel_directory, parsed_bids)
from feedworks.streaming.logs import log_line_stream
from feedworks.streaming.sinks import current_rows, keep_current, run_until_done


def error_counts_stream(lines: DataFrame) -> DataFrame:
    """Running error counts per raw hour and code."""
    return bid_error_counts(parsed_bids(lines))


def run_error_counts(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Process the files that have landed; return the current error counts."""
    keys = ["bid_date", "error"]
    stream = error_counts_stream(log_line_stream(spark, landing))
    run_until_done(keep_current(stream, f"{state}/table", f"{state}/checkpoint", keys))
    return current_rows(spark, f"{state}/table", stream.schema)


def best_bid_maxima_stream(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (motel_id, hour): the highest converted US, MX and CA prices so far.

    The state holds three maxima per key, which only grow, so every update is final for what
    has arrived. Names are joined when the result is read, to one row per motel and hour.
    """
    return converted_wide(parsed_bids(lines), rates).groupBy("motel_id", "hour").agg(
        *[F.max(m).alias(m) for m in MARKETS])


def best_bids_from_maxima(maxima: DataFrame, motels: DataFrame) -> DataFrame:
    """Best bids from per-market maxima (ties prefer US, then CA, then MX), with motel names."""
    best = best_of_columns(maxima, ["motel_id", "hour"], MARKET_PREFERENCE,
                           label="losa", value="price").join(motel_directory(motels), "motel_id")
    return best.select("motel_id", "motel_name", hour_text(F.col("hour")).alias("bid_date"),
                       "losa", "price")


def run_best_bids(spark: SparkSession, landing: str, state: str, motels: DataFrame,
                  rates: DataFrame) -> DataFrame:
    """Process the files that have landed; return the current best bids."""
    stream = best_bid_maxima_stream(log_line_stream(spark, landing), rates)
    keys = ["motel_id", "hour"]
    day = F.datediff("hour", F.lit("1970-01-01").cast("date"))
    run_until_done(keep_current(stream, f"{state}/table", f"{state}/checkpoint", keys, part=day))
    maxima = current_rows(spark, f"{state}/table", stream.schema)
    return best_bids_from_maxima(maxima, motels)
