"""Running totals over a keyed message stream, kept across restarts.

State lives in Spark's checkpointed state store, one entry per (topic, block) where a block
holds the keys ``[b*every, (b+1)*every)``. It keeps, for each key, the shard, position and value of
the delivery that counts: the one with the smallest (shard, position), however late it arrives.

Each micro-batch stores the new sums of its blocks in a table. Totals are prefix sums over that
table, which has one row per ``every`` keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from feedworks.functions.numbers import floor_div
from feedworks.operators.running import as_long, totals_from_blocks
from feedworks.plans.messages import REPORT_EVERY, decoded_messages, undecodable_messages
from feedworks.session import cut_lineage
from feedworks.streaming.logs import MAX_BYTES
from feedworks.streaming.sinks import current_rows, merge_batch, run_until_done

BLOCK_SCHEMA = "topic string, block long, total decimal(38,0), v0 long, k0 long"
STATE_SCHEMA = "counted binary"
DELIVERY = np.dtype([("held", "?"), ("shard", "<i4"), ("position", "<i8"), ("value", "<i8")])


def _fold_block(every: int):
    """The per-(topic, block) state function: keep each key's first delivery and sum their values."""

    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState):
        topic, block = key
        counted = np.frombuffer(state.get[0], DELIVERY).copy() if state.exists else np.zeros(every, DELIVERY)
        changed = False
        for rows in chunks:
            rows = rows.sort_values(["shard", "position"]).drop_duplicates("key")
            place = rows["key"].to_numpy() % every
            old, new = counted[place], np.zeros(len(rows), DELIVERY)
            new["held"] = True
            for column in ("shard", "position", "value"):
                new[column] = rows[column].to_numpy()
            first = ~old["held"] | (new["shard"] < old["shard"]) | (
                (new["shard"] == old["shard"]) & (new["position"] < old["position"]))
            counted[place[first]] = new[first]
            changed |= bool(first.any())
        if not changed:
            return
        state.update((counted.tobytes(),))
        reported = bool(counted["held"][0])
        yield pd.DataFrame({"topic": [topic], "block": [block], "total": [Decimal(sum(counted["value"].tolist()))],
                            "v0": [int(counted["value"][0]) if reported else None],
                            "k0": [int(block) * every if reported else None]})

    return fold


def block_sums_stream(messages: DataFrame, every: int = REPORT_EVERY) -> DataFrame:
    """Updated (topic, block) sums of first deliveries, one row per block touched per batch."""
    decoded = decoded_messages(messages).withColumn("block", floor_div("key", every))
    return (decoded.select("topic", "block", "key", "value", "shard", "position")
            .groupBy("topic", "block")
            .applyInPandasWithState(_fold_block(every), StructType.fromDDL(BLOCK_SCHEMA),
                                    StructType.fromDDL(STATE_SCHEMA), "update",
                                    GroupStateTimeout.NoTimeout))


def read_keyed(spark: SparkSession, bootstrap_servers: str, topics: str,
               max_offsets_per_trigger: int = 100_000) -> DataFrame:
    """Subscribe to Kafka topics as ``(topic, shard, position, key, value, sent_at)`` text
    messages, at most ``max_offsets_per_trigger`` per batch. Needs the Spark Kafka connector."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topics)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", max_offsets_per_trigger).load()
            .select("topic", F.col("partition").alias("shard"), F.col("offset").alias("position"),
                    F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    F.col("timestamp").cast("timestamp_ntz").alias("sent_at")))


def console_report(totals_stream: DataFrame, checkpoint: str):
    """Print 'num - <key>; sum - <total>' lines of a totals stream to the console."""
    return (totals_stream.select(F.format_string("num - %d; sum - %d", "key", "total")
                                 .alias("value"))
            .writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def message_stream(spark: SparkSession, landing: str, schema: StructType,
                   max_bytes: int = MAX_BYTES) -> DataFrame:
    """Messages of the completed Parquet files in ``landing``, up to ``max_bytes`` per batch."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .parquet(landing))


def run_running_total(spark: SparkSession, landing: str, state: str, schema: StructType,
                      every: int = REPORT_EVERY) -> DataFrame:
    """Process the landed message files; return the current ``(topic, key, total)`` rows.

    Undecodable messages are copied to ``state/quarantine`` by a second, exactly-once query. Each
    batch writes the totals that it may have changed to ``state/report/batch=<id>``, as lines
    'num - <key>; sum - <total>'.
    """
    blocks, keys = f"{state}/blocks", ["topic", "block"]

    def totals() -> DataFrame:
        rows = current_rows(spark, blocks, StructType.fromDDL(BLOCK_SCHEMA))
        return totals_from_blocks(rows, "topic", "block", "total", "v0", "k0", "key")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        merge_batch(batch, batch_id, blocks, keys)
        touched = batch.groupBy("topic").agg(F.min("block").alias("from"))
        lines = totals().join(touched, "topic").where(floor_div("key", every) >= F.col("from")).select(
            F.concat(F.lit("num - "), "key", F.lit("; sum - "), "total").alias("line"))
        lines.write.mode("overwrite").parquet(f"{state}/report/batch={batch_id}")

    stream = message_stream(spark, landing, schema)
    sums = (block_sums_stream(stream, every).writeStream.outputMode("update")
            .foreachBatch(publish).option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True).start())
    aside = (undecodable_messages(stream).writeStream.format("parquet")
             .option("path", f"{state}/quarantine")
             .option("checkpointLocation", f"{state}/quarantine_checkpoint")
             .trigger(availableNow=True).start())
    run_until_done(sums)
    run_until_done(aside)
    return totals().select("topic", "key", as_long(F.col("total")).alias("total"))
