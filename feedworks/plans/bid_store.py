"""A stored best-bid table, partitioned by day, into which daily bid files are merged.

A candidate wins only with a higher price, or an equal price in a preferred market (US, then CA,
then MX). So neither the order of the files nor merging one again makes a difference, and late
lines simply update an older day. The stream's checkpoint records the files that were merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.best import best_of_rows
from feedworks.plans.bids import (MARKET_PREFERENCE, best_bids_from_lookups, exchange_rates_eur, motel_directory,
                                  parsed_bids)
from feedworks.session import cut_lineage
from feedworks.sources.stored import merge_partitions, read_stored
from feedworks.streaming.logs import MAX_BYTES

KEYS = ["motel_id", "bid_date", "motel_name"]
SCHEMA = "motel_id string, motel_name string, bid_date string, losa string, price double"


def merge_bid_lines(lines: DataFrame, store: str, names: DataFrame, eur: DataFrame) -> None:
    """Merge the best bids of raw ``lines`` into the table, replacing the days they belong to.

    ``names`` and ``eur`` are the lookups of :func:`feedworks.plans.bids.best_bids_from_lookups`."""
    rows = best_bids_from_lookups(parsed_bids(lines), names, eur).withColumn(
        "day", F.to_date(F.substring("bid_date", 1, 10)))
    merge_partitions(cut_lineage(rows), store, ["day"], lambda both: best_of_rows(
        both, [*KEYS, "day"], "losa", "price", MARKET_PREFERENCE))


def merge_landed_files(spark: SparkSession, landing: str, store: str, checkpoint: str, motels: DataFrame,
                       rates: DataFrame, files_at_once: int | None = None) -> None:
    """Merge the completed bid files in ``landing`` that no earlier call with this ``checkpoint`` did,
    ``files_at_once`` at a time. After a stop, the files of the unfinished merge come again.

    By default a merge takes files up to ``MAX_BYTES``: each one writes the days that it touches again,
    so their number must not grow with the pieces that a day's file comes in."""
    names, eur = cut_lineage(motel_directory(motels)), cut_lineage(exchange_rates_eur(rates))
    limit = {"maxFilesPerTrigger": files_at_once} if files_at_once else {"maxBytesPerTrigger": MAX_BYTES}
    lines = (spark.readStream.options(**limit).option("lineSep", "\n").text(landing)
             .withColumnRenamed("value", "line"))
    query = (lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda batch, _: merge_bid_lines(batch, store, names, eur)).start())
    query.awaitTermination()


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: one row per (motel_id, bid_date, motel_name)."""
    stored = read_stored(spark, store)
    return spark.createDataFrame([], SCHEMA) if stored is None else stored.select(
        "motel_id", "motel_name", "bid_date", "losa", "price")
