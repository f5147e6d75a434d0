"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedworks.llm.words import slices
from feedworks.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps neither recompute it
    nor depend on the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fields(df: DataFrame, *columns: str, **added: str) -> T.StructType:
    """Schema of some columns of ``df`` followed by added ones (name=type)."""
    kept = [T.StructField(c, df.schema[c].dataType) for c in columns]
    new = [T.StructField(c, T.DataType.fromDDL(kind)) for c, kind in added.items()]
    return T.StructType(kept + new)


def map_texts(df: DataFrame, schema: T.StructType,
              step: Callable[[pa.RecordBatch], dict], text: str = "text") -> DataFrame:
    """Apply ``step`` to parts of the rows that hold a few megabytes of text each.

    ``step`` returns the result's columns by name: arrays or NumPy arrays of equal length.
    """
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                out = step(part)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names)],
                    names=names)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Join and cut batches sorted by ``key`` so that all rows of a key are in one batch."""
    held, n, least = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < least:
            continue
        joined = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        keys = column(joined, key).dictionary_encode("encode").indices.to_numpy()
        cut = int(np.argmax(keys == keys[-1]))
        if cut:
            yield joined.slice(0, cut)
        held, n = [joined.slice(cut)], n - cut
        least = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """One list per row 0..n-1 from values whose row numbers are sorted."""
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def flat(column_of_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row that each belongs to; null lists are empty."""
    lengths = column_of_lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column_of_lists.flatten().to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(lengths)), lengths)
