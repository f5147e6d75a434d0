"""Language-model scores by logistic context mixing.

A text is a sequence of words and an end. A word's probability is that of its class, six bits that
follow from its first letters, times that of the word within its class.

* The class is predicted bit by bit from the words before it (see ``word_contexts``), so a text that
  runs on as the training texts do costs less than its words in another order.
* Within the class, a word's probability adds its discounted training count to what a spelling
  model makes of the mass set free. That model mixes hashed contexts too: bytes and the closing space
  are bits, predicted from the last one to four bytes and from the whole word so far. A new word thus
  costs what its spelling costs.

Contexts are counted, and both sets of mixing weights fitted online, over all training texts or
words. Each task learns from its share; weights are averaged and tallies summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import word_contexts as wc
from feedworks.llm.common import column, fields, lists, map_texts, stored, table
from feedworks.llm.words import SPACED_LOWER, hash_words, slices, text_buffer

ORDERS = 5
TABLE_BITS = 20
HEAD_WORDS = 1 << 18
_GATES, _BINS = 8 * (ORDERS + 1), 33
_SPACE = 0x20
_END = 0  # hash of the end token


@dataclass
class Mixer:
    """Logits per context slot (float16), their evidence, mixing weights and refinement table."""

    logits: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def _word_counts(batch: pa.RecordBatch) -> dict:
    data, at = text_buffer(column(batch, "text"))
    words = hash_words(data, at, SPACED_LOWER)
    training = column(batch, "training").to_numpy(zero_copy_only=False)
    hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    in_training = np.bincount(inverse, np.repeat(training, np.diff(words.first)), minlength=len(hashes))
    spelled = [data[a:b].tobytes().lower() for a, b in zip(words.starts[first], words.ends[first])]
    return {"hash": np.append(hashes.view(np.int64), _END), "word": pa.array([*spelled, b""], pa.binary()),
            "n_train": np.append(in_training, training.sum()).astype(np.int64),
            "n_all": np.append(np.bincount(inverse, minlength=len(hashes)), len(training)).astype(np.int64)}


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Bytes of the words with their closing spaces, the word of each, and each byte's contexts."""
    data = np.frombuffer(b" ".join([*words.to_pylist(), b""]), dtype=np.uint8)
    begins = np.concatenate([[True], data[:-1] == _SPACE])
    word = np.cumsum(begins) - 1
    place = np.arange(len(data)) - np.flatnonzero(begins)[word]
    contexts, before = [], np.zeros(len(data), dtype=np.uint64)
    for order in range(1, ORDERS):
        earlier = np.zeros(len(data), dtype=np.uint64)
        earlier[order:] = data[:-order]
        before = before | (np.where(place >= order, earlier, 0).astype(np.uint64) << np.uint64(8 * (order - 1)))
        contexts.append(before * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order))
    powers = np.full(int(place.max()) + 1, 0xD6E8FEB86659FD93, dtype=np.uint64)
    sums = np.concatenate([[0], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[place])]).astype(np.uint64)
    contexts.append((sums[:-1] - sums[:-1][np.flatnonzero(begins)][word]) * np.uint64(0xA24BAED4963EE407))
    return data, word, contexts


def _bits(data: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the eight places in a byte: the bit there, and the slot of every context."""
    for place in range(8):
        known = ((data.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - place)) * np.uint64(0xC2B2AE3D27D4EB4F)
        slots = np.stack([((c ^ known) * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(64 - TABLE_BITS) for c in contexts])
        slots = slots.astype(np.int64) + (np.arange(ORDERS, dtype=np.int64) << TABLE_BITS)[:, None]
        yield place, (data >> np.uint8(7 - place)) & 1, slots


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to a few thousand words."""
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            yield batch.slice(at, 8192)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Bits and ones per context slot, over a partition of the vocabulary."""
    counts = np.zeros((2, ORDERS << TABLE_BITS), dtype=np.float32)
    for batch in _pieces(batches):
        data, _, contexts = _spelled(column(batch, "word"))
        for _, bit, slots in _bits(data, contexts):
            np.add.at(counts[0], slots.ravel(), np.float32(1))
            np.add.at(counts[1], slots[:, bit == 1].ravel(), np.float32(1))
    return counts.ravel()


def _mix(logits: np.ndarray, seen: np.ndarray, place: int, weights: np.ndarray):
    """Gate and mixed logit of every bit."""
    longest = ((seen > 1.5) * np.arange(1, ORDERS + 1)[:, None]).max(axis=0)
    gate = longest * 8 + place
    return gate, np.clip(np.einsum("kn,nk->n", logits, weights[gate]), -15, 15)


def _refine(refined: np.ndarray, gate: np.ndarray, logit: np.ndarray):
    """Bins beside a logit, the share of the upper one, and the refined probability of a 1."""
    at = (logit + 16) * ((_BINS - 1) / 32)
    low = at.astype(np.int64)
    share = at - low
    return low, share, refined[gate, low] * (1 - share) + refined[gate, low + 1] * share


def _start() -> tuple[np.ndarray, np.ndarray]:
    centres = 1 / (1 + np.exp(-np.linspace(-16, 16, _BINS)))
    return np.full((_GATES, ORDERS), 0.4), np.tile(centres, (_GATES, 1))


def train_mixer(batches: Iterator[pa.RecordBatch], n: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn weights, and hits and trials for the refinement, online over vocabulary rows.

    Each word is predicted from the counts without its own, as a new one would be."""
    weights, refined = _start()
    speed = np.full((_GATES, ORDERS), 1e-3)
    hits, trials = refined * 20, np.full(refined.shape, 20.0)
    for batch in _pieces(batches):
        data, _, contexts = _spelled(column(batch, "word"))
        for place, bit, slots in _bits(data, contexts):
            zeros, own = (n[slots] - ones[slots] - (1 - bit)).clip(0), (ones[slots] - bit).clip(0)
            logits = np.log((own + 0.2) / (zeros + 0.2))
            gate, logit = _mix(logits, own + zeros, place, weights)
            low, share, _ = _refine(refined, gate, logit)
            for at, part in ((low, 1 - share), (low + 1, share)):
                np.add.at(hits, (gate, at), part * bit)
                np.add.at(trials, (gate, at), part)
            error = bit - 1 / (1 + np.exp(-logit))
            total = np.bincount(gate, minlength=_GATES)[:, None] + 1
            slope = np.stack([np.bincount(gate, error * x, minlength=_GATES) for x in logits], axis=1) / total
            speed = 0.95 * speed + 0.05 * slope ** 2
            weights += 0.01 * slope / np.sqrt(speed + 1e-8)
    return weights, hits, trials


def byte_scores(words: pa.Array, model: Mixer) -> tuple[np.ndarray, np.ndarray]:
    """Natural-log probability of every byte of the words and their closing spaces, and its word."""
    data, word, contexts = _spelled(words)
    total = np.zeros(len(data))
    for place, bit, slots in _bits(data, contexts):
        gate, logit = _mix(model.logits[slots].astype(np.float32), model.seen[slots], place, model.weights)
        p = 0.5 / (1 + np.exp(-logit)) + 0.5 * _refine(model.refined, gate, logit)[2]
        total += np.log(np.where(bit == 1, p, 1 - p).clip(1e-9))
    return total, word


def spelling_scores(words: pa.Array, model: Mixer) -> np.ndarray:
    """Natural-log probability of every word with its closing space."""
    total, word = byte_scores(words, model)
    return np.bincount(word, total, minlength=len(words))


def _counted(rows: DataFrame, count, size: int) -> np.ndarray:
    """Sum of the arrays of ``size`` counts that ``count`` makes of each partition; only cells in use travel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(batches)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 1 << 18):
            some = used[at:at + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some].astype(np.float64))], names=["cell", "n"])

    found = rows.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    out = np.zeros(size, dtype=np.float32)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out


def _fitted(rows: DataFrame, learn, weights: np.ndarray, refined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and refinement that ``learn`` fits online in each partition, averaged by their numbers of
    trials; those given if there is nothing to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hits, trials = learn(batches)
        share = np.concatenate([np.full(own.size, trials.sum()), trials.ravel()])
        total = np.concatenate([own.ravel() * trials.sum(), hits.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.float64)),
                                          pa.array(share.astype(np.float64))], names=["cell", "total", "share"])

    found = rows.mapInArrow(run, "cell long, total double, share double").groupBy("cell").agg(
        (F.sum("total") / F.sum("share")).alias("mean")).toArrow()
    out = np.concatenate([weights.ravel(), refined.ravel()])
    out[found["cell"].to_numpy()] = found["mean"].to_numpy()
    return out[:weights.size].reshape(weights.shape), out[weights.size:].reshape(refined.shape)


def train_spelling(vocabulary: DataFrame) -> Mixer:
    """The spelling model of the distinct training words."""
    known = vocabulary.where("n_train > 0").select("hash", "word")
    size = ORDERS << TABLE_BITS
    n, ones = _counted(known, _count_contexts, 2 * size).reshape(2, size)
    tables = vocabulary.sparkSession.sparkContext.broadcast((n, ones))
    weights, refined = _fitted(known, lambda batches: train_mixer(batches, *tables.value), *_start())
    return Mixer(np.log((ones + 0.2) / ((n - ones).clip(0) + 0.2)).astype(np.float16),
                 np.minimum(n, 100).astype(np.float16), weights, refined)


def _token_batches(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[wc.Tokens]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            data, at = text_buffer(column(part, "text"))
            yield wc.tokens(data, hash_words(data, at, SPACED_LOWER), classes)


def train_contexts(texts: DataFrame, classes: np.ndarray) -> wc.Mixed:
    """The model of word classes, learned from all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(map(wc.count, _token_batches(batches, classes)), np.zeros(wc.ROWS * wc.CLASSES, dtype=np.int64))

    nodes = wc.tree(_counted(texts, count, wc.ROWS * wc.CLASSES))
    tables = texts.sparkSession.sparkContext.broadcast(nodes)

    def learn(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fit = wc.Fit(tables.value)
        for seen in _token_batches(batches, classes):
            fit.learn(seen)
        return fit.weights, fit.hits, fit.trials

    return wc.Mixed.of(nodes, *_fitted(texts, learn, *wc.start()))


def _starts(model: Mixer) -> np.ndarray:
    """Probability of each pair of first bytes under the spelling model."""
    letters = [bytes([b]) for b in range(256) if b != _SPACE]
    words = [b"", *letters, *(a + b for a in letters for b in letters)]
    total, word = byte_scores(pa.array(words, pa.binary()), model)
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    total[begins[1:]] += total[begins[1:] + 1]
    out = np.zeros(1 << 16)
    out[[int.from_bytes((w + b" ")[:2].ljust(2, b"\0"), "big") for w in words]] = np.exp(total[begins])
    return out


def score_texts(docs: DataFrame, training: str, head_words: int = HEAD_WORDS) -> DataFrame:
    """Score every text by a model learned from the rows for which the condition ``training`` holds.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end per text.
    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed token counts),
    ``score`` (log10 probability by the mixed model) and ``bits_per_byte``. A null or empty text
    is its end alone; without training rows all counts are 0.

    The ``head_words`` most frequent words go to every task, so the words left to join are rare.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    counted = fields(docs, hash="long", word="binary", n_train="long", n_all="long")
    words = stored(map_texts(docs, counted, _word_counts).groupBy("hash", "word").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")), "vocabulary")
    n_tokens, n_distinct, once, twice = words.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)), *(F.count_if(F.expr(f"n_train {which}")) for which in ("> 0", "= 1", "= 2"))).first()
    # Absolute discounting: each distinct word gives up this part of its count to the spelling model.
    discount = (once + 0.5) / (once + 2 * twice + 1)
    spelling = train_spelling(words)
    model = spark.sparkContext.broadcast(spelling)

    # Training tokens by their first two bytes: a class holds neighbours with a fair share of all.
    begins = words.where("n_train > 0").groupBy(F.hex(F.expr("substring(concat(word, X'20'), 1, 2)")).alias("begin")).agg(
        F.sum("n_train").alias("n"), F.sum(F.col("n_train") - discount).alias("kept")).toArrow().to_pandas()
    mass = np.zeros((2, 1 << 16))
    mass[:, [int(b.ljust(4, "0"), 16) for b in begins["begin"]]] = begins["n"], begins["kept"]
    half = np.cumsum(mass[0]) - mass[0] / 2
    classes = np.minimum(half * wc.CLASSES / max(n_tokens, 1), wc.CLASSES - 1).astype(np.int64)
    alone = _starts(spelling)
    if n_tokens:
        alone = (mass[1].clip(0) + discount * n_distinct * alone) / n_tokens
    alone = np.log(np.bincount(classes, alone, minlength=wc.CLASSES).clip(1e-300))
    contexts = spark.sparkContext.broadcast(train_contexts(docs.where("training").select("text"), classes))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            spelled = np.exp(spelling_scores(column(batch, "word"), model.value))
            if n_tokens:
                counts = column(batch, "n_train").to_numpy()
                spelled = ((counts - discount).clip(0) + discount * n_distinct * spelled) / n_tokens
            scores = np.log10(spelled.clip(1e-300))
            yield pa.RecordBatch.from_arrays([*(column(batch, c) for c in ("hash", "n_train", "n_all")), pa.array(scores)],
                                             names=["hash", "n_train", "n_all", "score"])

    rated = stored(words.mapInArrow(rate, "hash long, n_train long, n_all long, score double"), "word-scores")
    head = rated.orderBy(F.desc("n_all"), "hash").limit(head_words).select("hash", "n_train", "score").toArrow().to_pandas()
    head = head.sort_values("hash")
    frequent = spark.sparkContext.broadcast(tuple(head[c].to_numpy() for c in head))
    floor = float(np.log10(n_tokens + 0.5 * (n_distinct + 1)))

    def look_up(batch: pa.RecordBatch) -> dict:
        data, at = text_buffer(column(batch, "text"))
        words = hash_words(data, at, SPACED_LOWER)
        hashes, counts, scores = frequent.value
        own, n = words.hashes.view(np.int64), batch.num_rows
        doc = np.concatenate([np.repeat(np.arange(n), np.diff(words.first)), np.arange(n)])
        own = np.concatenate([own, np.full(n, _END)])
        place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        found = hashes[place] == own
        count, doc_found = counts[place[found]], doc[found]
        rare = np.sort(doc[~found], kind="stable")
        # What the words before a token tell about its class replaces what the token alone does.
        seen = wc.tokens(data, words, classes)
        gained = (contexts.value.score(seen) - alone[seen.classes]) / np.log(10)
        return {"doc_id": column(batch, "doc_id"), "n_bytes": np.diff(at), "n_tokens": np.bincount(doc, minlength=n),
                "n_known": np.bincount(doc_found[count > 0], minlength=n),
                "base": np.bincount(doc_found, np.log10(count + 0.5), minlength=n),
                "score": np.bincount(doc_found, scores[place[found]], minlength=n) + np.bincount(seen.text, gained, minlength=n),
                "rare": lists(own[~found][np.argsort(doc[~found], kind="stable")], rare, n)}

    schema = fields(docs, "doc_id", n_bytes="long", n_tokens="long", n_known="long", base="double", score="double",
                    rare="array<long>")
    first = stored(map_texts(docs, schema, look_up).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (first.select("row", F.explode("rare").alias("hash")).join(rated.drop("n_all"), "hash")
            .groupBy("row").agg(F.count_if(F.col("n_train") > 0).alias("rare_known"),
                                F.sum(F.log10(F.col("n_train") + 0.5)).alias("rare_base"), F.sum("score").alias("rare_score")))

    def both(name: str):
        return F.col(name) + F.coalesce(F.col(f"rare_{name.removeprefix('n_')}"), F.lit(0))

    return first.join(rare, "row", "left").select(
        "doc_id", "n_tokens", both("n_known").alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * floor).alias("base_score"), both("score").alias("score"),
        (-both("score") / F.log10(F.lit(2.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1


def language_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model that never saw the held-out fifth."""
    scored = score_texts(table(spark, folder, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 5 != 1")
    return scored.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
