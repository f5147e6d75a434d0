"""Line dedup against sharded minimal perfect hash tables.

The distinct lines of the corpus are spread over shards by hash. Each shard holds a minimal
perfect hash: an array of displacements that gives every line its own slot in three compact
arrays (fingerprint, number of documents, largest document id). Documents probe these arrays by
line hash with plain column expressions; lines are never joined with lines, and a line that a
third of the corpus holds only makes one shard's probes many, which a skewed join splits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, free_name, map_texts, stored, table
from feedworks.llm.words import WHITE, text_buffer

MIN_DOCS = 5
MIN_CHARS = 40
SHARD_LINES = 2048
_TRIES = np.arange(1 << 18)


def _key(line: bytes, least: int) -> bytes | None:
    """Normal form of a line of at least ``least`` code points, else None."""
    key = line.strip(WHITE).lower()
    if len(key) < least or (len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least):
        return None
    return key


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and independent 32-bit fingerprint of each key."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype=np.int64).reshape(-1, 2)
    return digests[:, 0], digests[:, 1].astype(np.int32)


def _lines(least: int) -> Callable[[pa.RecordBatch], dict]:
    def distinct_keys(batch: pa.RecordBatch) -> dict:
        data, at = text_buffer(column(batch, "text"))
        keys, rows = [], []
        for i in range(batch.num_rows):
            own = {_key(line, least) for line in data[at[i]:at[i + 1]].tobytes().split(b"\n")} - {None}
            keys.extend(own)
            rows.extend([i] * len(own))
        hashes, prints = _hashes(keys)
        return {"doc_id": column(batch, "doc_id").take(pa.array(rows, pa.int64())), "hash": hashes, "print": prints}

    return distinct_keys


def _slots(first: np.ndarray, second: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
    return (first + second * (shift & 4095) + (shift >> 12)) % n


def perfect_hash(first: np.ndarray, second: np.ndarray, buckets: np.ndarray, n_buckets: int) -> np.ndarray | None:
    """Displacement per bucket that maps all keys one to one onto slots 0..n-1.

    A displacement d >= 0 has a low part of 12 bits and a high part, and puts a key at
    (first + low * second + high) mod n; d < 0 names the slot -d - 1 of a lone key. Returns None
    if two keys of a bucket can't be told apart.
    """
    n = len(first)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=n_buckets)
    begins = np.cumsum(sizes) - sizes
    free, shifts = np.ones(n, dtype=bool), np.zeros(n_buckets, dtype=np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    for bucket in by_size[sizes[by_size] > 1]:
        keys = order[begins[bucket]:begins[bucket] + sizes[bucket]]
        for tries in np.split(_TRIES, [32, 1024, 1 << 14]):
            slots = np.sort(_slots(first[keys, None], second[keys, None], tries, n), axis=0)
            good = free[slots].all(axis=0) & (np.diff(slots, axis=0) > 0).all(axis=0)
            if good.any():
                break
        else:
            return None
        shifts[bucket] = tries[good.argmax()]
        free[slots[:, good.argmax()]] = False
    lone = np.flatnonzero(sizes == 1)
    shifts[lone] = -np.flatnonzero(free) - 1
    return shifts


def _parts(hashes: np.ndarray, prints: np.ndarray, seed: int, n_buckets: int):
    """The three numbers that place a key; the column expressions in ``probe`` say the same."""
    unsigned = hashes.view(np.uint64)
    return ((unsigned >> np.uint64(seed)).astype(np.int64) & 0x7FFFFFFF,
            (prints.view(np.uint32) >> np.uint32(seed)).astype(np.int64) + 1,
            ((unsigned >> np.uint64(33)) % np.uint64(n_buckets)).astype(np.int64))


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One row with the arrays of a shard's distinct lines."""
    hashes, prints = lines["hash"].to_numpy(), lines["print"].to_numpy()
    n, n_buckets = len(lines), len(lines) // 3 + 1
    for seed in range(16):
        first, second, buckets = _parts(hashes, prints, seed, n_buckets)
        shifts = perfect_hash(first, second, buckets, n_buckets)
        if shifts is not None:
            break
    else:
        raise ValueError("two lines of a shard have equal hashes")
    shift = shifts[buckets]
    slots = np.where(shift < 0, -shift - 1, _slots(first, second, shift, n))
    at = np.empty(n, dtype=np.int64)
    at[slots] = np.arange(n)
    return pd.DataFrame({"shard": lines["shard"].iloc[:1].to_numpy(), "seed": [seed], "shifts": [shifts],
                         "prints": [prints[at]], "counts": [lines["n_docs"].to_numpy()[at]],
                         "keepers": [lines["keeper"].to_numpy()[at]]})


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """Sharded hash tables over the distinct (hash, print) of ``lines``."""
    distinct = lines.groupBy("hash", "print").agg(F.count(F.lit(1)).cast("int").alias("n_docs"),
                                                  F.max("doc_id").alias("keeper"))
    return distinct.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(
        build_shard, "shard int, seed int, shifts array<long>, prints array<int>, counts array<int>, keepers array<long>")


def _shard(shards: int):
    return F.pmod(F.xxhash64("hash"), F.lit(shards)).cast("int")


def probe(lines: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``lines`` with the number of documents and the largest doc_id that the index has for them."""
    slot = F.expr("""
        CASE WHEN shift < 0 THEN -shift - 1
        ELSE pmod((shiftrightunsigned(hash, seed) & 2147483647)
                  + (shift & 4095) * (shiftrightunsigned(print & 4294967295L, seed) + 1)
                  + shiftright(shift, 12), cast(size(prints) as long)) END""")
    found = (lines.withColumn("shard", _shard(shards)).join(index, "shard")
             .withColumn("shift", F.expr("get(shifts, cast(pmod(shiftrightunsigned(hash, 33), size(shifts)) as int))"))
             .withColumn("slot", slot.cast("int")))
    return found.where(F.get("prints", "slot") == F.col("print")).select(
        *lines.columns, F.get("counts", "slot").alias("n_docs"), F.get("keepers", "slot").alias("keeper"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines that many documents share from all but one of them.

    Lines are compared without surrounding white space and with A-Z in lower case. A line of at
    least ``min_chars`` characters that ``min_docs`` or more rows hold stays only where
    ``doc_id`` is largest. Returns every row of ``docs`` with all its columns, ``text`` holding
    the lines left, and ``n_lines`` and ``n_dropped`` (they replace columns of those names).
    A null text is an empty one. A row without ``doc_id`` keeps its lines and counts for none;
    a repeated row counts each time, and rows that share the largest ``doc_id`` all keep the line.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    lines = stored(map_texts(known, fields(known, "doc_id", hash="long", print="int"), _lines(min_chars)), "lines")
    shards = lines.count() // SHARD_LINES + 1
    repeated = probe(lines, line_index(lines, shards), shards).where(
        (F.col("n_docs") >= min_docs) & (F.col("keeper") != F.col("doc_id")))
    drop = free_name(docs, "dropped_lines")
    drops = repeated.groupBy(F.col("doc_id").alias(f"{drop}_id")).agg(F.collect_list("hash").alias(drop))
    docs = docs.drop("n_lines", "n_dropped")
    joined = docs.join(drops, docs["doc_id"] == drops[f"{drop}_id"], "left").drop(f"{drop}_id")
    others = [c for c in docs.columns if c != "text"]

    def strip(batch: pa.RecordBatch) -> dict:
        data, at = text_buffer(column(batch, "text"))
        texts, n_lines, n_dropped = [], [], []
        for i, gone in enumerate(column(batch, drop)):
            text = data[at[i]:at[i + 1]].tobytes()
            n_lines.append(text.count(b"\n") + 1)
            if gone.is_valid:
                gone, own = set(gone.as_py()), text.split(b"\n")
                keys = [_key(line, min_chars) for line in own]
                hashes = iter(_hashes([k for k in keys if k is not None])[0].tolist())
                own = [line for line, key in zip(own, keys) if key is None or next(hashes) not in gone]
                n_dropped.append(n_lines[-1] - len(own))
                text = b"\n".join(own)
            else:
                n_dropped.append(0)
            texts.append(text)
        return {c: column(batch, c) for c in others} | {
            "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": n_lines, "n_dropped": n_dropped}

    return map_texts(joined, fields(docs, *docs.columns, n_lines="long", n_dropped="long"), strip)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, those dropped as repeats, and a digest of the text left."""
    left = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
