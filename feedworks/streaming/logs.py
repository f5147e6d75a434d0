"""Log files: continuous copying into rolling files, and the longest token so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.longest import token_candidates
from feedworks.streaming.sinks import current_rows, keep_current, run_until_done

MAX_BYTES = 64 << 30


def log_line_stream(spark: SparkSession, landing: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Lines of completed log files, split on line feeds only (a carriage return inside a line
    stays part of it). A batch takes files up to ``max_bytes``, or one larger file."""
    return (spark.readStream.option("maxBytesPerTrigger", max_bytes).option("lineSep", "\n")
            .text(landing).withColumnRenamed("value", "line"))


def ingest_logs(spark: SparkSession, landing: str, output: str, checkpoint: str,
                max_lines_per_file: int = 1_000_000, max_bytes: int = MAX_BYTES) -> None:
    """Copy every line of the completed files in ``landing`` to text files in ``output``,
    at most ``max_lines_per_file`` lines each. The file sink and the checkpoint together make
    the copy exactly-once across restarts; ``max_bytes`` bounds what a batch takes in."""
    query = (log_line_stream(spark, landing, max_bytes).select(F.col("line").alias("value"))
             .writeStream.format("text").option("lineSep", "\n")
             .option("maxRecordsPerFile", max_lines_per_file)
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    run_until_done(query)


def ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines written by :func:`ingest_logs` (files committed by the stream only)."""
    return spark.read.option("lineSep", "\n").text(output).select(F.col("value").alias("line"))


def run_log_ingest(spark: SparkSession, landing: str, state: str,
                   max_lines_per_file: int = 1_000_000) -> DataFrame:
    ingest_logs(spark, landing, f"{state}/output", f"{state}/checkpoint", max_lines_per_file)
    return ingested_lines(spark, f"{state}/output")


def shortest_word_by_length_stream(lines: DataFrame) -> DataFrame:
    """Per token length in bytes, the smallest token so far; the state has one row per length."""
    return token_candidates(lines).groupBy("length").agg(F.min("word").alias("word"))


def run_longest_word(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Process the files that have landed; return the current longest token."""
    stream = shortest_word_by_length_stream(log_line_stream(spark, landing))
    keys = ["length"]
    run_until_done(keep_current(stream, f"{state}/table", f"{state}/checkpoint", keys))
    per_length = current_rows(spark, f"{state}/table", stream.schema)
    return per_length.orderBy(F.col("length").desc()).limit(1).select("length", "word")
