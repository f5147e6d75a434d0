"""Keyed message stream captured from a topic: decoding, running totals and republishing.

Each message carries a text ``key`` (an integer, consecutive from 0 within a topic) and a text
``value`` (a 64-bit integer). Redelivered messages repeat a key; the first delivery, the one
with the smallest (shard, position), is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.numbers import plain_long
from feedworks.operators.gaps import missing_runs
from feedworks.operators.running import running_total_at
from feedworks.session import cut_lineage, run_folder
from feedworks.sources.stored import replace_table
from feedworks.sources.tables import read_table

REPORT_EVERY = 1000


def _typed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_k", plain_long(F.col("key"))) \
        .withColumn("_v", plain_long(F.col("value")))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Decodable messages with numeric key and value (redeliveries kept)."""
    return (_typed(messages).where(F.col("_k").isNotNull() & F.col("_v").isNotNull())
            .select("topic", "shard", "position", F.col("_k").alias("key"),
                    F.col("_v").alias("value"), "sent_at"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose key or value is not plain integer text, with the raw key and value."""
    return (_typed(messages).where(F.col("_k").isNull() | F.col("_v").isNull())
            .select("topic", "shard", "position", "key", "value", "sent_at"))


def decode_with_quarantine(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Write undecodable messages to ``quarantine_path`` (Parquet) and return the decoded ones."""
    undecodable_messages(messages).write.mode("overwrite").parquet(quarantine_path)
    return decoded_messages(messages)


def delivery_order(shard: F.Column, position: F.Column) -> F.Column:
    """(shard, position) as one number in the same order. A decimal keeps ``min_by`` in a hash
    aggregate, where a struct would force a sort, and holds every pair of 32 and 64 bits."""
    return (shard.cast("decimal(10,0)") * F.lit(str(2 * 10**19)).cast("decimal(20,0)") + position).cast("decimal(38,0)")


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row per (topic, key): the value of the delivery with the smallest (shard, position).

    A hash aggregate with map-side combine, so redeliveries collapse before the shuffle.
    """
    order = delivery_order(F.col("shard"), F.col("position"))
    return decoded.groupBy("topic", "key").agg(F.min_by("value", order).alias("value"))


def running_total(messages: DataFrame, every: int = REPORT_EVERY) -> DataFrame:
    """``(topic, key, total)`` at each decoded key divisible by ``every``: the sum of the values
    of all decoded keys up to and including it, in key order. Overflow raises."""
    return running_total_at(first_deliveries(decoded_messages(messages)), "topic", "key",
                            "value", every)


def missing_message_keys(messages: DataFrame) -> DataFrame:
    """Per topic, the runs of keys from 0 to the greatest that no decodable message holds."""
    return missing_runs(decoded_messages(messages), "topic", "key")


def report_lines(totals: DataFrame) -> DataFrame:
    """Console report lines 'num - <key>; sum - <total>'."""
    return totals.select(F.format_string("num - %d; sum - %d", "key", "total").alias("value"))


def keyed_records(messages: DataFrame) -> DataFrame:
    """One record per (topic, key) to publish: key and value as plain decimal text."""
    first = first_deliveries(decoded_messages(messages))
    return first.select("topic", F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"))


def publish_keyed(records: DataFrame, bootstrap_servers: str, topic_prefix: str = "") -> None:
    """Publish records to Kafka, one topic per source topic, waiting for every replica.

    Needs the Spark Kafka connector on the classpath.
    """
    (records.select(F.concat(F.lit(topic_prefix), F.col("topic")).alias("topic"), "key", "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .option("kafka.enable.idempotence", "true")
     .save())


def publish_to_folder(records: DataFrame, folder: str) -> DataFrame:
    """Publish records where there is no broker: one folder of Parquet files per topic, complete
    once the write returns. Returns the records read back."""
    replace_table(records, folder, ["topic"])
    return records.sparkSession.read.schema(records.schema).parquet(folder).select(*records.columns)


# ---------------------------------------------------------------------------------- jobs

def decode_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    messages = read_table(spark, tables, "messages")
    return decode_with_quarantine(messages, run_folder(spark, "message_quarantine"))


def running_total_job(spark: SparkSession, tables: str) -> DataFrame:
    return running_total(read_table(spark, tables, "messages"))


def missing_message_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    return missing_message_keys(read_table(spark, tables, "messages"))


def publish_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the records: to the Kafka brokers that ``spark.feedworks.brokers`` names, else to
    one folder per topic."""
    records = keyed_records(read_table(spark, tables, "messages"))
    brokers = spark.conf.get("spark.feedworks.brokers", None)
    if brokers:
        records = cut_lineage(records)
        publish_keyed(records, brokers)
        return records
    return publish_to_folder(records, run_folder(spark, "published"))
