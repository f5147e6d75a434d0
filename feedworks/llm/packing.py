"""Packing into length buckets whose bounds minimise padding.

The number of sequences per length is all that bucket bounds depend on, and lengths are at most
``max_tokens``, so the global histogram is small; dynamic programming over it is exact.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feedworks.llm.common import column, fields, table
from feedworks.llm.words import slices

MAX_TOKENS = 4096
N_BUCKETS = 16
BATCH_TOKENS = 1 << 16
TASK_TOKENS = 1 << 22
WORD = r"[^\x20\x09-\x0D]+"


def best_bounds(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets for which padding each of ``counts``
    sequences of ``lengths`` (ascending) to its bucket's bound adds the fewest tokens."""
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.float64)])
    m = len(lengths)
    cost, cuts = np.where(np.arange(m + 1) == 0, 0.0, np.inf), []
    for _ in range(min(n_buckets, m)):
        following, cut = np.full(m + 1, np.inf), np.zeros(m + 1, dtype=np.int64)
        following[0] = 0.0
        for end in range(1, m + 1):
            padding = cost[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            cut[end] = padding.argmin()
            following[end] = padding[cut[end]]
        cost = following
        cuts.append(cut)
    bounds, end = [], m
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def _cuts(text: str, token: re.Pattern, max_tokens: int) -> list[int]:
    """Where the pieces of ``text`` start and end: every piece but the last has ``max_tokens``."""
    starts = [found.start() for found in islice(token.finditer(text), max_tokens, None, max_tokens)]
    return [0, *starts, len(text)]


def _sequences(batch: pa.RecordBatch, token: re.Pattern, max_tokens: int) -> Iterator[tuple]:
    """(doc_id, piece, first_token, n_tokens, text) of each document's sequences in turn."""
    for doc_id, text, total in zip(*(column(batch, name).to_pylist() for name in ("doc_id", "text", "total"))):
        text = text or ""
        cuts = _cuts(text, token, max_tokens) if total > max_tokens else [0, len(text)]
        for piece, first in enumerate(range(0, total, max_tokens)):
            # A piece that holds the end mark alone has no text of its own.
            span = text[cuts[piece]:cuts[piece + 1]] if piece + 1 < len(cuts) else ""
            yield doc_id, piece, first, min(max_tokens, total - first), span


def pack(docs: DataFrame, token: str = WORD, max_tokens: int = MAX_TOKENS, n_buckets: int = N_BUCKETS,
         batch_tokens: int = BATCH_TOKENS, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Deal every document's text to padded training batches.

    A token is a match of the pattern ``token``; each document has one more, its end mark. A document
    longer than ``max_tokens`` becomes several sequences. Each sequence goes to the bucket with
    the smallest bound that holds it, and ``batch_tokens`` divided by that bound sequences form a
    batch. Returns one row per sequence: ``doc_id``, ``piece`` (from 0), ``first_token``,
    ``n_tokens``, ``text``, ``padded_to`` and ``batch``; the rows of a batch follow each other. A
    document's pieces joined in order are its text. Null and empty texts hold only their end mark;
    repeated rows are sequences of their own; no rows give no batches.

    Texts are not shuffled: each task fills its own batches and leaves at most one unfilled per
    bucket, so neighbouring partitions are read together until a task has ``task_tokens``.
    """
    length = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(token)).cast("long") + 1
    sized = docs.select("doc_id", "text", length.alias("total"))
    full = F.floor((F.col("total") - 1) / max_tokens)
    runs = F.array(F.struct(F.lit(max_tokens).cast("long").alias("n_tokens"), full.alias("n")),
                   F.struct((F.col("total") - full * max_tokens).alias("n_tokens"), F.lit(1).cast("long").alias("n")))
    histogram = (sized.select(F.inline(runs)).where("n > 0").groupBy("n_tokens").agg(F.sum("n").alias("n"))
                 .orderBy("n_tokens").toArrow().to_pandas())
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["n"].to_numpy()
    bounds = best_bounds(lengths, counts, n_buckets)
    schema = fields(docs, "doc_id", piece="long", first_token="long", n_tokens="long", text="string",
                    padded_to="long", batch="string")
    arrow, pattern = to_arrow_schema(schema), re.compile(token)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, waiting = TaskContext.get().partitionId(), count(), [[] for _ in bounds]

        def batch_of(bound: int, rows: list[tuple]) -> pa.RecordBatch:
            name = f"{bound}-{task}-{next(number)}"
            named = zip(*((*row, bound, name) for row in rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(named, arrow)], schema=arrow)

        parts = (part for batch in batches for part in slices(batch, "text"))
        for row in chain.from_iterable(_sequences(part, pattern, max_tokens) for part in parts):
            bucket = bisect_left(bounds, row[3])
            waiting[bucket].append(row)
            if (len(waiting[bucket]) + 1) * bounds[bucket] > batch_tokens:
                yield batch_of(bounds[bucket], waiting[bucket])
                waiting[bucket] = []
        yield from (batch_of(bound, rows) for bound, rows in zip(bounds, waiting) if rows)

    tasks = int((lengths * counts).sum()) // task_tokens + 1
    return sized.coalesce(tasks).mapInArrow(deal, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sequences with their text, bucket and batch."""
    return pack(table(spark, folder, "documents"))
