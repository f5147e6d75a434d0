"""Impression reports maintained continuously as daily impression files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.operators.topk import top_k
from feedworks.plans.impressions import DIMENSIONS, city_counts, label_counts_by_id
from feedworks.streaming.logs import MAX_BYTES
from feedworks.streaming.sinks import current_rows, keep_current, run_until_done


def impression_stream(spark: SparkSession, landing: str, schema: StructType,
                      max_bytes: int = MAX_BYTES) -> DataFrame:
    """Rows of the completed Parquet impression files in ``landing``, up to ``max_bytes`` per batch."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .parquet(landing))


def visitor_counts_stream(impressions: DataFrame) -> DataFrame:
    return impressions.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n"))


def run_top_visitor_ids(spark: SparkSession, landing: str, state: str, schema: StructType,
                        n: int = 100) -> DataFrame:
    """Process the files that have landed; return the current top ``n`` visitor ids."""
    stream = visitor_counts_stream(impression_stream(spark, landing, schema))
    keys = ["visitor_id"]
    run_until_done(keep_current(stream, f"{state}/table", f"{state}/checkpoint", keys))
    counts = current_rows(spark, f"{state}/table", stream.schema)
    return top_k(counts, n, [F.col("n").desc(), F.col("visitor_id").asc()])


def run_city_agent_counts(spark: SparkSession, landing: str, state: str, schema: StructType,
                          cities: DataFrame) -> DataFrame:
    """Process the files that have landed; return the current per-city label counts.

    The stream counts per city id; names are joined to the counts when they are read."""
    stream = label_counts_by_id(impression_stream(spark, landing, schema))
    keys = ["city_id", *DIMENSIONS]
    run_until_done(keep_current(stream, f"{state}/table", f"{state}/checkpoint", keys))
    return city_counts(current_rows(spark, f"{state}/table", stream.schema), cities)
