"""Stored tables on the shared file system: replacing, partition-wise replacing, reading back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import cut_lineage, run_folder


def _gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of a partition brought together, so that each small partition is one
    file; adaptive execution splits large ones again. It is off in a stream's batches, where Spark
    ignores the hint and every task would write a file into every partition."""
    if not partition_by:
        return df
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *map(F.col, partition_by))
    return df.repartition(*map(F.col, partition_by))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole content of the Parquet table at ``path`` (a rerun replaces
    everything, never appends)."""
    writer = _gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` into the partitioned table at ``path``, replacing only the partitions that
    ``df`` holds rows for; other partitions stay as they are."""
    (_gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_partitions(rows: DataFrame, path: str, partition_by: Sequence[str],
                     combine: Callable[[DataFrame], DataFrame]) -> None:
    """Put ``rows`` together with what the table at ``path`` holds in their partitions, and replace
    these partitions by what ``combine`` makes of both. Other partitions are not read."""
    stored = read_stored(rows.sparkSession, path)
    if stored is not None:
        touched = rows.select(*partition_by).distinct()
        rows = stored.join(touched, list(partition_by), "left_semi").unionByName(rows)
    # Saved before the partitions that it comes from are replaced.
    replace_partitions(cut_lineage(combine(rows)), path, partition_by)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` to the Parquet table at ``path``."""
    writer = _gathered(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the session table ``name`` (replacing it) and return a reader of it.

    Its files lie in a new folder below the shared one, not in the warehouse, which may be a
    local folder; they stay there when the table is dropped."""
    df.write.mode("overwrite").option("path", run_folder(df.sparkSession, name)).saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(df_or_session, name: str) -> None:
    """Drop the session table ``name`` if it exists."""
    session = getattr(df_or_session, "sparkSession", df_or_session)
    session.sql(f"DROP TABLE IF EXISTS {name}")


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write one unquoted line per row, fields joined by ``sep``, nulls as empty fields, no
    header. Rerunning replaces the folder."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
