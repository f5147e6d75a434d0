"""Tables that streams keep current: every batch replaces the partitions that its rows belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedworks.session import cut_lineage
from feedworks.sources.stored import merge_partitions, read_stored

PARTS = 32


def merge_batch(batch: DataFrame, batch_id: int, folder: str, keys: Sequence[str], part: Column | None = None) -> None:
    """Store the rows of a batch in place of those with the same ``keys``.

    ``part`` is a whole number that follows from the keys; only partitions that the batch touches
    are written again. A batch that runs twice leaves the same table.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)) if part is None else part
    rows = cut_lineage(batch.withColumns({"part": part.cast("int"), "batch": F.lit(batch_id).cast("long")}))
    values = [c for c in batch.columns if c not in keys]

    def latest(both: DataFrame) -> DataFrame:
        # A key has one row per batch, so each column's last value comes from the same row.
        return both.groupBy(*keys, "part").agg(*[F.max_by(c, "batch").alias(c) for c in values],
                                               F.max("batch").alias("batch"))

    merge_partitions(rows, folder, ["part"], latest)


def current_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows stored by :func:`merge_batch`, one per key; none if nothing has been written yet."""
    stored = read_stored(spark, folder)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def keep_current(stream: DataFrame, folder: str, checkpoint: str, keys: Sequence[str],
                 part: Column | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ``stream``, an aggregate by ``keys``, and keep its latest rows as a table in ``folder``.

    With ``available_now`` the query takes in what has landed and stops."""
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, folder, keys, part)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
