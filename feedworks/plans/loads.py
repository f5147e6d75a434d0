"""Loading feeds into stored, partitioned tables and converting text inputs to Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import compact_day_text
from feedworks.plans import bids as bid_plan
from feedworks.plans.impressions import file_day
from feedworks.session import run_folder
from feedworks.sources.stored import replace_partitions, replace_table
from feedworks.sources.tables import read_table


def rows_per_partition(stored: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per value of a partition column of a stored table (null is its own row)."""
    return stored.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def preview(stored: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows of a stored table, for inspection."""
    return stored.limit(k)


# ---------------------------------------------------------------------------------- flights

def load_flights(flights: DataFrame, path: str) -> None:
    """Replace the flight table at ``path`` with ``flights``, partitioned by month."""
    replace_table(flights, path, ["month"])


def flight_table_load_job(spark: SparkSession, tables: str) -> DataFrame:
    path = run_folder(spark, "flights_by_month")
    flights = read_table(spark, tables, "flights")
    load_flights(flights, path)
    stored = spark.read.schema(flights.schema).parquet(path)
    preview(stored).show(truncate=False)
    return rows_per_partition(stored.withColumn("month", F.col("month").cast("int")), "month")


# ---------------------------------------------------------------------------------- impressions

def load_impression_day(day_rows: DataFrame, path: str) -> None:
    """Load the rows of one daily impression file into the table at ``path``, partitioned by
    the file's day ('yyyy-MM-dd'). Loading a day again replaces that day only."""
    day = compact_day_text(file_day(F.col("source_file")))
    replace_partitions(day_rows.withColumn("day", day), path, ["day"])


def load_impression_files(spark: SparkSession, files: dict[str, str], path: str) -> None:
    """Load daily impression files one day at a time, in file-name order.

    ``files`` maps each daily file name ('imp.yyyyMMdd.txt') to the path of its rows (Parquet);
    each load reads only that file.
    """
    for name in sorted(files):
        rows = spark.read.parquet(files[name]).withColumn("source_file", F.lit(name))
        load_impression_day(rows, path)


def day_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(day, n)``: rows stored per day in the impression table at ``path`` (none if nothing
    has been loaded); shows any five of them."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], "day string, n bigint")
    preview(stored).show(truncate=False)
    return rows_per_partition(stored.withColumn("day", F.col("day").cast("string")), "day")


# ---------------------------------------------------------------------------------- bids

def bid_file_day(file_name: F.Column) -> F.Column:
    """'yyyy-MM-dd' of a daily bid file named like 'bids-yyyyMMdd-pNNN.txt'."""
    return compact_day_text(F.regexp_extract(file_name, r"([0-9]{8})", 1))


def bid_inputs_to_parquet(bid_lines: DataFrame, motel_lines: DataFrame, rates: DataFrame,
                          folder: str) -> dict[str, str]:
    """Write the three bid-job inputs as Parquet tables below ``folder``; reruns overwrite.

    ``bids``: every line parsed into named fields, partitioned by the file's day;
    ``motels``: distinct motel lines parsed; ``rates``: the rate rows as they are.
    Returns the table paths by name.
    """
    paths = {name: f"{folder}/{name}" for name in ("bids", "motels", "rates")}
    parsed = bid_plan.parsed_bids(bid_lines).withColumn("day", bid_file_day(F.col("file_name")))
    replace_table(parsed, paths["bids"], ["day"])
    replace_table(bid_plan.motel_names(motel_lines), paths["motels"])
    replace_table(rates, paths["rates"])
    return paths


def written_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(name, n)``: rows stored in each written table."""
    result = None
    for name, path in paths.items():
        try:
            stored = spark.read.parquet(path)
        except AnalysisException:  # an empty input leaves no data files to read
            stored = spark.createDataFrame([], "x int")
        one = stored.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        result = one if result is None else result.unionByName(one)
    return result


def _bid_parquet_inputs(spark: SparkSession, tables: str) -> dict[str, str]:
    return bid_inputs_to_parquet(read_table(spark, tables, "bid_lines"),
                                 read_table(spark, tables, "motel_lines"),
                                 read_table(spark, tables, "exchange_rates"),
                                 run_folder(spark, "bid_inputs"))


def bid_inputs_to_parquet_job(spark: SparkSession, tables: str) -> DataFrame:
    return written_rows(spark, _bid_parquet_inputs(spark, tables))


def best_bids_from_parquet(spark: SparkSession, paths: dict[str, str],
                           ties: str = "all") -> DataFrame:
    """Best bids computed from the Parquet tables of :func:`bid_inputs_to_parquet`."""
    return bid_plan.best_bids(spark.read.parquet(paths["bids"]),
                              spark.read.parquet(paths["motels"]),
                              spark.read.parquet(paths["rates"]), ties=ties)


def best_bids_ranked_job(spark: SparkSession, tables: str) -> DataFrame:
    """Best bids with every tied market, straight from the Parquet inputs."""
    return bid_plan.best_bids(bid_plan.parsed_bids(read_table(spark, tables, "bid_lines")),
                              read_table(spark, tables, "motel_lines"),
                              read_table(spark, tables, "exchange_rates"), ties="all")
