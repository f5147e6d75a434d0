"""Substring dedup by level-wise doubling of repeated word windows.

Windows of half the length are tried first. Of every full window only its anchor, the smallest
hash among the half windows inside it, is counted over the corpus: equal windows have equal
anchors, and neighbouring windows mostly share one, so few rows are shuffled. Only windows whose
anchor occurs in another document grow to full length and are counted themselves.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, flat, map_texts, table
from feedworks.llm.words import SPACED, hash_words, mix, text_buffer, windows

WINDOW_WORDS = 20


def _in_document(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Hashes that differ between the documents of a batch."""
    return mix(hashes + docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _listed(hashes: np.ndarray, docs: np.ndarray, known: pa.Array) -> np.ndarray:
    """Whether each hash is in its own document's list."""
    values, rows = flat(known)
    return np.isin(_in_document(hashes, docs), _in_document(values.view(np.uint64), rows))


def _full_windows(batch: pa.RecordBatch, length: int):
    """Words of the batch, and of every full window: first word, document and anchor."""
    words = hash_words(*text_buffer(column(batch, "text")), SPACED)
    docs = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    n = max(len(docs) - length + 1, 0)
    starts = np.flatnonzero(docs[:n] == docs[len(docs) - n:])
    half = length // 2
    halves = windows(words.hashes, half)
    anchors = halves[:n].copy()
    for step in range(1, length - half + 1):
        np.minimum(anchors, halves[step:step + n], out=anchors)
    return words, starts, docs[starts], anchors[starts]


def _identified(batch: pa.RecordBatch) -> np.ndarray:
    return column(batch, "doc_id").is_valid().to_numpy(zero_copy_only=False)


def _first_of_each(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of each (document, hash)."""
    return np.unique(_in_document(hashes, docs), return_index=True)[1]


def _rows(batch: pa.RecordBatch, hashes: np.ndarray, docs: np.ndarray) -> dict:
    first = np.sort(_first_of_each(hashes, docs))
    return {"hash": hashes[first].view(np.int64), "doc_id": column(batch, "doc_id").take(pa.array(docs[first]))}


def _cut(text: bytes, keep: np.ndarray | None) -> bytes:
    words = text.split()
    return b" ".join(words if keep is None else compress(words, keep))


def drop_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a ``window``-word run that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document;
    runs are judged on the input, not on what is left. Words are separated by ASCII white space
    and compared exactly. Returns ``doc_id``, ``text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``, one row per input row. Null and empty texts give an empty
    text. A row without ``doc_id`` has no place in the order: it only loses what it repeats
    itself, and takes nothing from others. Rows that share a ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", "text")
    hashed = fields(docs, "doc_id", hash="long")

    def anchors(batch: pa.RecordBatch) -> dict:
        _, _, doc, anchor = _full_windows(batch, window)
        return _rows(batch, anchor, doc)

    # Anchors found once in the corpus go back to their document: its other windows may repeat.
    single = (map_texts(docs.where("doc_id is not null"), hashed, anchors).groupBy("hash")
              .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
              .groupBy("doc_id").agg(F.collect_list("hash").alias("single")))
    grown = docs.join(single, "doc_id", "left")

    def candidates(batch: pa.RecordBatch) -> dict:
        words, starts, doc, anchor = _full_windows(batch, window)
        repeated = _identified(batch)[doc] & ~_listed(anchor, doc, column(batch, "single"))
        return _rows(batch, windows(words.hashes, window)[starts[repeated]], doc[repeated])

    owned = (map_texts(grown, hashed, candidates).groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
             .groupBy("doc_id").agg(F.collect_list("hash").alias("owned")))

    def cut(batch: pa.RecordBatch) -> dict:
        words, starts, doc, anchor = _full_windows(batch, window)
        full = windows(words.hashes, window)[starts]
        repeats = np.ones(len(full), dtype=bool)
        repeats[_first_of_each(full, doc)] = False
        maybe = np.flatnonzero(~repeats & ~_listed(anchor, doc, column(batch, "single"))
                               & _identified(batch)[doc])
        repeats[maybe] = ~_listed(full[maybe], doc[maybe], column(batch, "owned"))
        covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        covered[starts[repeats]] += 1
        covered[starts[repeats] + window] -= 1
        keep = np.cumsum(covered[:-1]) == 0
        data, at = text_buffer(column(batch, "text"))
        removed = np.add.reduceat(np.append(~keep, 0), words.first[:-1]) * (np.diff(words.first) > 0)
        texts = [_cut(data[at[i]:at[i + 1]].tobytes(), keep[words.of(i)] if removed[i] else None)
                 for i in range(batch.num_rows)]
        return {"doc_id": column(batch, "doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": np.diff(words.first), "n_removed": removed.astype(np.int64)}

    result = fields(docs, "doc_id", "text", n_words="long", n_removed="long")
    return map_texts(grown.join(owned, "doc_id", "left"), result, cut)


def repeated_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those removed as repeats, and a digest of the rest."""
    cut = drop_repeated_windows(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
