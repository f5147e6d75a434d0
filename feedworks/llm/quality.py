"""Quality rules: word and repetition counts per document, and boilerplate lines per host.

A first pass over the texts leaves a hash per distinct line. How many documents of a host hold each
line is counted from the hashes alone; those of boilerplate lines then go back to the texts that
hold them, and a second pass cuts the lines and counts words and repetitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, map_texts, stored, table
from feedworks.llm.words import SPACED, hash_words, mix, text_buffer, windows

REPEAT_WORDS = 8
HOST_LIMIT = 10
HOST_SHARE = 0.02
LEAST_WORDS = 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated_words(hashes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a window of ``length`` words that its document holds twice."""
    n = max(len(docs) - length + 1, 0)
    starts = np.flatnonzero(docs[:n] == docs[len(docs) - n:])
    own = mix(windows(hashes, length)[starts] ^ mix(docs[starts].astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(own) else starts
    covered = np.zeros(len(docs) + 1, dtype=np.int64)
    covered[again] += 1
    covered[again + length] -= 1
    return np.cumsum(covered[:-1]) > 0


def _between(flags: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of set flags in each range."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[ends] - sums[begins]


def _line_key(line: bytes) -> int | None:
    """Hash of a line's words, A-Z in lower case; a line without words has none."""
    words = line.lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def _line_keys(batch: pa.RecordBatch) -> dict:
    data, at = text_buffer(column(batch, "text"))
    keys = [list({_line_key(line) for line in data[a:b].tobytes().split(b"\n")} - {None}) for a, b in zip(at, at[1:])]
    return {"own": column(batch, "own"), "host": column(batch, "host"), "lines": pa.array(keys, pa.list_(pa.int64()))}


def _measure(batch: pa.RecordBatch) -> dict:
    """Counts of the whole texts, and the texts without the lines whose hashes are in ``gone``."""
    data, at = text_buffer(column(batch, "text"))
    words = hash_words(data, at, SPACED)
    begins, ends = words.first[:-1], words.first[1:]
    repeated = _repeated_words(words.hashes, np.repeat(np.arange(batch.num_rows), ends - begins), REPEAT_WORDS)
    part, low = data[at[0]:at[-1]], at - at[0]
    points = (SPACED[part] != 0) & ((part & 0xC0) != 0x80)
    duplicates, texts, left = [], column(batch, "text").to_pylist(), ends - begins
    for i, gone in enumerate(column(batch, "gone").to_pylist()):
        lines = data[at[i]:at[i + 1]].tobytes().split(b"\n")
        filled = [line for line in lines if line.strip()]
        duplicates.append(len(filled) - len(set(filled)))
        if gone:
            gone = set(gone)
            text = b"\n".join(line for line in lines if _line_key(line) not in gone)
            texts[i], left[i] = text.decode(), len(text.split())
    return {"doc_id": column(batch, "doc_id"), "n_words": ends - begins,
            "word_chars": _between(points, low[:-1], low[1:]), "n_symbols": _between(_SYMBOL[part], low[:-1], low[1:]),
            "n_dup_lines": duplicates, "n_repeat_words": _between(repeated, begins, ends), "n_left": left,
            "text": pa.array(texts, pa.string())}


def assess(docs: DataFrame, host: str = "source", host_limit: int = HOST_LIMIT, host_share: float = HOST_SHARE,
           least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts without boilerplate lines, quality counts and whether to keep each document.

    Lines, compared with single spaces and A-Z in lower case, are boilerplate if more than
    ``host_limit`` documents of one host hold them, and more than ``host_share`` of all its
    documents. A document fails if it has under ``least_words``
    words, if over 30 % of its words lie in 8-word runs that it repeats, or if fewer than
    ``least_words`` words are left without boilerplate (``n_left``). Returns one row per input
    row: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_left``, ``base_failed``, ``kept`` and ``text`` (without
    its boilerplate lines; the counts before ``n_left`` are of the whole text). Null and empty
    texts have no words and fail; documents without a host are compared with each other.
    """
    docs = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").withColumn(
        "own", F.xxhash64("doc_id", "host", "text"))
    lines = stored(map_texts(docs, fields(docs, "own", "host", lines="array<long>"), _line_keys), "line-keys").select(
        "own", F.coalesce("host", F.lit("")).alias("host"), F.explode("lines").alias("line"))
    limits = docs.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.greatest(F.lit(host_limit), F.count(F.lit(1)) * host_share).alias("limit"))
    common = stored(lines.groupBy("host", "line").count().where(F.col("count") > host_limit).join(limits, "host")
                    .where(F.col("count") > F.col("limit")).select("host", "line"), "boilerplate")
    # Equal rows have the same key and the same lines, so the key need not tell them apart.
    gone = lines.join(common, ["host", "line"]).groupBy("own").agg(F.collect_set("line").alias("gone"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_left")
    schema = fields(docs, "doc_id", **dict.fromkeys(counts, "long"), text="string")
    measured = map_texts(docs.drop("host").join(gone, "own", "left"), schema, _measure)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", *counts, failed.alias("base_failed"),
                           (~failed & (F.col("n_left") >= least_words)).alias("kept"), "text")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, verdict and text left of every document, its source standing for the host."""
    report = assess(table(spark, folder, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_left", "text")
