"""The whole bid job over raw text inputs: error report and best-bid report as comma lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.numbers import decimal_text
from feedworks.plans.bids import best_bids, bid_error_counts, parsed_bids
from feedworks.sources.tables import read_positional, read_lines_with_file

RATE_FIELDS = ["valid_from", "currency_name", "currency_code", "rate"]


def _line(*cols: F.Column) -> F.Column:
    """Fields joined with commas, nulls written as empty fields (no quoting, no header)."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def error_lines(parsed: DataFrame) -> DataFrame:
    """'bid_date,error,n' for each error count."""
    e = bid_error_counts(parsed)
    return e.select(_line(F.col("bid_date"), F.col("error"), F.col("n")).alias("value"))


def best_bid_lines(parsed: DataFrame, motels: DataFrame, rates: DataFrame) -> DataFrame:
    """'motel_id,motel_name,bid_date,losa,price' for each best bid; prices print in their
    shortest form with a digit after the point ('2.0', '1.49')."""
    b = best_bids(parsed, motels, rates)
    return b.select(_line(F.col("motel_id"), F.col("motel_name"), F.col("bid_date"),
                          F.col("losa"), decimal_text(F.col("price"))).alias("value"))


def run_bid_report(spark: SparkSession, bids_path: str, motels_path: str, rates_path: str,
                   output: str) -> DataFrame:
    """Read the three text inputs, write ``output/erroneous`` and ``output/aggregated`` (a
    rerun replaces both folders), and return every written line as ``(output, line)``."""
    parsed = parsed_bids(read_lines_with_file(spark, bids_path))
    motels = spark.read.text(motels_path).withColumnRenamed("value", "line")
    rates = read_positional(spark, rates_path, RATE_FIELDS).withColumn("rate", F.expr("try_cast(rate as double)"))
    error_lines(parsed).write.mode("overwrite").text(f"{output}/erroneous")
    best_bid_lines(parsed, motels, rates).write.mode("overwrite").text(f"{output}/aggregated")
    return written_lines(spark, output)


def written_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines of both report folders, labelled with the folder name."""
    parts = [spark.read.text(f"{output}/{name}").select(F.lit(name).alias("output"),
                                                         F.col("value").alias("line"))
             for name in ("erroneous", "aggregated")]
    return parts[0].unionByName(parts[1])
