"""Benchmark decontamination with suffix arrays over the training text.

Each task builds suffix arrays over its documents, a few megabytes at a time, and looks every
benchmark suffix up in them by binary search. The benchmark is the stated query set: it is sent
out in blocks of at most ``block_words`` words, so what a task holds does not grow with it.
Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, free_name, lists, map_texts, table
from feedworks.llm.words import ALNUM_LOWER, Words, hash_words, text_buffer

WINDOW_WORDS = 13
BLOCK_WORDS = 1 << 20


@dataclass
class Suffixes:
    """Benchmark words as codes (1 and up, 0 after each item) and the suffixes to look up."""

    vocabulary: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _suffixes(hashes: list[np.ndarray], items: list[int], window: int) -> Suffixes:
    vocabulary, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    sizes = np.array([len(h) for h in hashes])
    padded = np.zeros(len(codes) + len(sizes), dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    padded[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes + 1
    counts = np.maximum(sizes - window, 0) + 1
    ranks = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return Suffixes(vocabulary, padded, np.repeat(begins, counts) + ranks,
                    np.repeat(np.minimum(sizes, window), counts), np.repeat(np.array(items), counts))


def suffix_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of bounded size; items without words and without an id are left out."""
    hashes, items, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    for item, text in rows.toLocalIterator(prefetchPartitions=True):
        words = hash_words(*text_buffer(pa.array([text])), ALNUM_LOWER).hashes
        if len(words):
            hashes.append(words)
            items.append(item)
            size += len(words)
        if size >= block_words:
            yield _suffixes(hashes, items, window)
            hashes, items, size = [], [], 0
    if hashes:
        yield _suffixes(hashes, items, window)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the first ``depth`` codes or more, by prefix doubling."""
    ranks = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    size = 1
    while size < depth:
        following = np.zeros_like(ranks)
        following[:-size] = ranks[size:]
        ranks = np.unique(ranks * (len(codes) + 2) + following, return_inverse=True)[1].astype(np.int64) + 1
        size *= 2
    return np.argsort(ranks, kind="stable")


def _search(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, past: bool) -> np.ndarray:
    """First place in ``order`` whose suffix is not below (``past``: is above) each wanted prefix.

    Prefixes are rows padded with -1; ``text`` must be padded by their width."""
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(order))
    used, row = wanted >= 0, np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        found = text[order[middle][:, None] + np.arange(wanted.shape[1])]
        differs = (found != wanted) & used
        at = differs.argmax(axis=1)
        unequal = differs[row, at]
        below = np.where(unequal, found[row, at] < wanted[row, at], past)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _codes(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Benchmark code of each word, 0 if the benchmark lacks it."""
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(vocabulary & np.uint64(len(maybe) - 1)).astype(np.int64)] = True
    some = np.flatnonzero(maybe[(words.hashes & np.uint64(len(maybe) - 1)).astype(np.int64)])
    at = np.minimum(np.searchsorted(vocabulary, words.hashes[some]), len(vocabulary) - 1)
    out = np.zeros(len(words.hashes), dtype=np.int64)
    out[some] = np.where(vocabulary[at] == words.hashes[some], at + 1, 0)
    return out


def matches(words: Words, tests: Suffixes) -> dict[str, np.ndarray]:
    """Every place where a benchmark window occurs: first word, window length, item, and the
    length of the whole verbatim match from there."""
    codes, doc = _codes(words, tests.vocabulary), np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    # Only runs of benchmark words can hold a match; a 0 separates them.
    known = codes > 0
    joined = known[1:] & known[:-1] & (doc[1:] == doc[:-1])
    run = np.concatenate([[0], np.cumsum(~joined)]) if len(codes) else doc
    keep = known & (np.bincount(run, minlength=1)[run] >= tests.lengths.min())
    where, run = np.flatnonzero(keep), run[keep]
    nothing = np.zeros(0, dtype=np.int64)
    if not len(where):
        return {"start": nothing, "length": nothing, "item": nothing, "longest": nothing, "doc": nothing}
    place = np.arange(len(where)) + np.concatenate([[0], np.cumsum(run[1:] != run[:-1])])
    width = int(tests.lengths.max())
    text = np.zeros(place[-1] + 2 + width, dtype=np.int64)
    word_at = np.zeros(len(text), dtype=np.int64)
    text[place], word_at[place] = codes[where], where
    order = suffix_array(text[:place[-1] + 1], width)

    wanted = tests.codes[np.minimum(tests.starts[:, None] + np.arange(width), len(tests.codes) - 1)]
    wanted[np.arange(width) >= tests.lengths[:, None]] = -1
    present = np.zeros(len(tests.vocabulary) + 1, dtype=bool)
    present[text] = True
    possible = np.flatnonzero((present[wanted] | (wanted < 0)).all(axis=1))
    wanted = wanted[possible]
    low, high = (_search(text, order, wanted, past) for past in (False, True))
    n = high - low
    query = np.repeat(possible, n)
    at = order[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    longest, growing = tests.lengths[query].copy(), np.arange(len(query))
    while len(growing):
        code = tests.codes[tests.starts[query[growing]] + longest[growing]]
        growing = growing[(code > 0) & (code == text[np.minimum(at[growing] + longest[growing], len(text) - 1)])]
        longest[growing] += 1
    start = word_at[at]
    return {"start": start, "length": tests.lengths[query], "item": tests.items[query],
            "longest": longest, "doc": doc[start]}


def _spans(batch: pa.RecordBatch, tests: Suffixes | None) -> dict:
    words = hash_words(*text_buffer(column(batch, "text")), ALNUM_LOWER)
    n, sizes = batch.num_rows, np.diff(words.first)
    none = pa.array([[]] * n, pa.list_(pa.int64()))
    out = {"doc_id": column(batch, "doc_id"), "text_key": column(batch, "text_key"), "n_words": sizes,
           "begins": none, "ends": none, "items": none, "longest": np.zeros(n, np.int64),
           "longest_at": pa.nulls(n, pa.int64())}
    found = matches(words, tests) if tests and len(words.hashes) else {"start": []}
    if not len(found["start"]):
        return out
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(covered, found["start"], 1)
    np.add.at(covered, found["start"] + found["length"], -1)
    hit = np.cumsum(covered[:-1]) > 0
    doc = np.repeat(np.arange(n), sizes)
    new = np.concatenate([[True], (doc[1:] != doc[:-1])])
    begins = np.flatnonzero(hit & (new | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & np.concatenate([new[1:] | ~hit[1:], [True]]))
    pairs = np.unique(np.stack([found["doc"], found["item"]]), axis=1)
    best = np.lexsort((found["start"], -found["longest"], found["doc"]))
    docs, first = np.unique(found["doc"][best], return_index=True)
    out["longest"][docs] = found["longest"][best][first]
    at = np.full(n, -1)
    at[docs] = found["start"][best][first] - words.first[docs]
    return out | {"begins": lists(begins - words.first[doc[begins]], doc[begins], n),
                  "ends": lists(ends + 1 - words.first[doc[ends]], doc[ends], n),
                  "items": lists(pairs[1], pairs[0], n), "longest_at": pa.array(at, mask=at < 0)}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """What each document shares verbatim with the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z in lower
    case. A benchmark item matches where ``window`` consecutive words of it (all of a shorter
    item) stand in the document. Returns one row per distinct (doc_id, text): ``n_words``,
    ``spans`` (matched word ranges, merged), ``n_hit`` words in them, ``items`` (ids of matching
    items, sorted), and the ``longest`` match in words with its first word ``longest_at``.
    Null texts have no words; items without text or id match nothing; equal rows give one row.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    schema = fields(docs, "doc_id", "text_key", n_words="long", begins="array<long>", ends="array<long>",
                    items="array<long>", longest="long", longest_at="long")

    def search(tests: Suffixes | None) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(tests)
        return map_texts(docs, schema, lambda batch: _spans(batch, sent.value))

    parts = [search(tests) for tests in suffix_blocks(benchmark, window, block_words)] or [search(None)]
    found = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("begins", "ends")))).alias("pieces"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max(F.struct("longest", (-F.col("longest_at")).alias("before"))).alias("best"))
    merged = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(F.greatest(done["end"], x["ends"]).alias("end"), (
            done["n"] + F.greatest(F.lit(0), x["ends"] - F.greatest(done["end"], x["begins"]))).alias("n")))
    return found.select("doc_id", "text_key", "n_words", F.col("pieces").alias("spans"),
                        merged["n"].alias("n_hit"), "items", F.col("best.longest").alias("longest"),
                        (-F.col("best.before")).alias("longest_at"))


def contaminated(share: int = 20):
    """True where at least one word in ``share`` of a document is matched."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages; all columns stay."""
    found = benchmark_matches(docs, benchmark, **settings).where(contaminated())
    key = free_name(docs, "text_key")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
    kept = docs.withColumn(key, F.xxhash64("text"))
    return kept.join(found, kept["doc_id"].eqNullSafe(found["found_id"]) & (kept[key] == found["found_key"]),
                     "left_anti").drop(key)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's benchmark matches and whether they make it contaminated."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), contaminated().alias("contaminated"),
                        "longest", "longest_at")
