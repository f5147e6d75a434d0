"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Texts with equal shingle sets form one class first, so exact copies cost nothing further. Each
class walks down random trees: at every node a few of its min-hash tokens are chosen, the choice
depending on the path alone, and it goes on to one child per chosen token. Similar sets share many
tokens and so meet at some leaf; the number of trees follows from the wanted recall. Classes that
meet are compared by sketch with the leaders of their leaf, which links groups loosely but misses
no pair; each loose group is then checked exactly, shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, free_name, lists, map_texts, stored, table
from feedworks.llm.components import components
from feedworks.llm.words import SPACED_LOWER, hash_words, mix, text_buffer, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TOKENS = 128
BLOCK_CLASSES = 1024


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingles; a text of fewer words is one shingle."""
    return np.unique(windows(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def _key(shingles: np.ndarray) -> int:
    """64-bit name of a set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles + np.uint64(1))) + np.uint64(len(shingles))])).view(np.int64)[0])


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One token per range of hash values: the smallest shingle there. Empty ranges borrow."""
    width = np.uint64((1 << 64) // TOKENS)
    ranges, first = np.unique(shingles // width, return_index=True)
    ranges = ranges.astype(np.int64)
    out = np.zeros(TOKENS, dtype=np.uint64)
    if len(ranges) == TOKENS:
        return shingles[first]
    # An empty range takes the token of the first full one in an order of its own.
    turns = (np.arange(TOKENS)[:, None] * 61 + _STEPS[None, :] * (2 * np.arange(TOKENS)[:, None] + 1)) % TOKENS
    full = np.full(TOKENS, -1)
    full[ranges] = first
    empty = np.flatnonzero(full < 0)
    choice = turns[empty, (full[turns[empty]] >= 0).argmax(axis=1)]
    out[ranges] = shingles[first]
    out[empty] = mix(shingles[full[choice]] + empty.astype(np.uint64))
    return out


_STEPS = np.arange(TOKENS)


def trees_for(recall: float, depth: int) -> int:
    """Trees after which two sets at the threshold have met with probability ``recall``.

    Such a pair shares one child per node on average, so this is the survival of a branching
    process with Poisson(1) children."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def chosen_paths(tokens: np.ndarray, trees: int, depth: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Leaves that each row of ``tokens`` reaches, with its row number."""
    limit = np.uint64(int(2**64 / (similarity * TOKENS)))
    rows = np.repeat(np.arange(len(tokens)), trees)
    paths = np.tile(mix(np.arange(1, trees + 1, dtype=np.uint64)), len(tokens))
    places = np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for _ in range(depth):
        node, place = np.nonzero(mix(paths[:, None] ^ places) < limit)
        paths = mix(paths[node] * np.uint64(3) + mix(tokens[rows[node], place] + places[place]))
        rows = rows[node]
    return rows, paths


def _sketch(trees: int, depth: int, length: int, similarity: float):
    def measure(batch: pa.RecordBatch) -> dict:
        words = hash_words(*text_buffer(column(batch, "text")), SPACED_LOWER)
        n = batch.num_rows
        keys, tokens = np.zeros(n, dtype=np.int64), np.zeros((n, TOKENS), dtype=np.uint64)
        for i in range(n):
            shingles = _shingles(words.hashes[words.of(i)], length)
            if len(shingles):
                keys[i], tokens[i] = _key(shingles), _min_hashes(shingles)
        filled = np.flatnonzero(np.diff(words.first) > 0)
        rows, paths = chosen_paths(tokens[filled], trees, depth, similarity)
        return {"row": column(batch, "row"), "doc_id": column(batch, "doc_id"), "key": pa.array(keys, mask=np.diff(words.first) == 0),
                "sketch": pa.array([t.tobytes() for t in (tokens >> np.uint64(7)).astype(np.uint8)], pa.binary()),
                "paths": lists(paths.view(np.int64), filled[rows], n)}

    return measure


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one ``key`` from sorted batches; a run that spans batches comes in parts,
    each after the first marked by ``metadata``."""
    last = None
    for batch in batches:
        keys = column(batch, key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a), last == keys[a]
                last = keys[a]


def _link_leaders(loose: float, close: float):
    """Compare each class with the leaders of its leaf; one that is close to none becomes a leader.

    If two classes are within the threshold and one is close to a leader, the other lies within
    twice the distance, so linking that far keeps every pair connected. Only links that join two
    groups are returned, so there are fewer than classes and leaders together. Where a leaf comes
    in several parts (``split``), each leader is also returned, linked to itself."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        leaders, joined = np.zeros((0, TOKENS), dtype=np.uint8), np.arange(0)
        for group, same in _groups(batches, "part"):
            if not same:
                keys, leaders, joined = [], np.zeros((8, TOKENS), dtype=np.uint8), np.arange(8)
            members, roots = [], []
            path, split = column(group, "path")[0].as_py(), column(group, "split")[0].as_py()
            sketches = np.frombuffer(b"".join(column(group, "sketch").to_pylist()), dtype=np.uint8).reshape(-1, TOKENS)
            for key, sketch in zip(column(group, "key").to_pylist(), sketches):
                alike = (leaders[:len(keys)] == sketch).mean(axis=1)
                near = np.unique(joined[:len(keys)][alike >= loose])
                for other in near[1:]:
                    members.append(keys[other])
                    roots.append(keys[near[0]])
                    joined[joined == other] = near[0]
                if len(near):
                    members.append(key)
                    roots.append(keys[near[0]])
                if not len(alike) or alike.max() < close:
                    if len(keys) == len(leaders):
                        leaders = np.concatenate([leaders, np.zeros_like(leaders)])
                        joined = np.concatenate([joined, np.arange(len(joined), 2 * len(joined))])
                    leaders[len(keys)] = sketch
                    if len(near):
                        joined[len(keys)] = near[0]
                    keys.append(key)
                    if split:
                        members.append(key)
                        roots.append(key)
            if members:
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(members)), pa.array(members), pa.array(roots)],
                                                 names=["path", "key", "leader"])

    return link


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    values, ids = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, ids = values[order], ids[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    shingle = np.cumsum(new) - 1
    shared = np.bincount(shingle)[shingle] > 1
    shingle, ids = np.unique(shingle[shared], return_inverse=True)[1], ids[shared]
    out, step = np.zeros((len(sets), len(sets)), dtype=np.float32), max(1, (1 << 21) // len(sets))
    for at in range(0, int(shingle.max()) + 1 if len(shingle) else 0, step):
        a, b = np.searchsorted(shingle, [at, at + step])
        present = np.zeros((len(sets), step), dtype=np.float32)
        present[ids[a:b], shingle[a:b] - at] = 1
        out += present @ present.T
    return out


def _verify(length: int, similarity: float):
    """Exact links inside each tile: their number per class, weighted by copies, and a root."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solve() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            words = hash_words(*text_buffer(column(rows, "text")), SPACED_LOWER)
            sets = [_shingles(words.hashes[words.of(i)], length) for i in range(rows.num_rows)]
            keys = column(rows, "key").to_numpy()
            good = [i for i, s in enumerate(sets) if len(s) and _key(s) == keys[i]]
            good = [good[i] for i in np.unique(keys[good], return_index=True)[1]] if good else []
            if not good:
                return pa.RecordBatch.from_pydict({"key": pa.array([], pa.int64()), "near": pa.array([], pa.int64()),
                                                   "root": pa.array([], pa.int64())})
            sizes = np.array([len(sets[i]) for i in good])
            common = _intersections([sets[i] for i in good])
            near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
            np.fill_diagonal(near, False)
            side, copies = column(rows, "side").to_numpy()[good], column(rows, "copies").to_numpy()[good]
            counted = near & (side[:, None] != side) if column(rows, "crossing")[0].as_py() else near
            keys = keys[good]
            roots = keys.copy()
            while True:
                lower = np.minimum(roots, np.where(near, roots, np.iinfo(np.int64).max).min(axis=1))
                if (lower == roots).all():
                    break
                roots = lower
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counted @ copies), pa.array(roots)],
                                              names=["key", "near", "root"])

        for group, same in _groups(batches, "tile"):
            if held and not same:
                yield solve()
                held = []
            held.append(group)
        if held:
            yield solve()

    return check


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a stored number per row, as ids may be missing or repeated."""
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")


def near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    Words stand between ASCII white space, A-Z in lower case; a text of fewer than
    ``shingle_words`` words is one shingle. Returns one row per input row: ``doc_id``,
    ``class_id`` (the smallest doc_id that chains of links reach) and ``n_links`` (other rows
    linked to it directly, copies included). Texts without words link to nothing and are their
    own class. Rows without ``doc_id`` take part; a class of only such rows has no id. ``settings``
    are those of ``classes_of_rows``.
    """
    docs = _numbered(docs.select(F.col("doc_id").cast("long"), "text"), "row")
    return classes_of_rows(docs, **settings).select("doc_id", "class_id", "n_links")


def classes_of_rows(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                    recall: float = RECALL, block_classes: int = BLOCK_CLASSES) -> DataFrame:
    """Near-duplicate classes of stored rows ``row`` (a number of its own), ``doc_id`` and ``text``.

    Returns ``row``, ``doc_id``, ``class_id``, ``class_row`` (the row with the class's smallest
    doc_id, and of these the smallest number) and ``n_links``.

    Leaves and groups of more than ``block_classes`` different texts are split, so that no task
    grows with them.
    """
    depth = max(2, math.ceil(math.log(max(docs.count(), 1)) / math.log(64)))
    schema = fields(docs, "row", "doc_id", key="long", sketch="binary", paths="array<long>")
    measured = stored(map_texts(docs, schema, _sketch(trees_for(recall, depth), depth, shingle_words, similarity)), "sketches")
    classes = stored(measured.where("key is not null").groupBy("key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("sketch", "paths")).alias("own")).select(
        "key", "first", "copies", "own.*"), "classes")

    distance = 1 - similarity

    def linked(leaves: DataFrame, reach: float) -> DataFrame:
        return (leaves.join(classes.select("key", "sketch"), "key").repartition("part").sortWithinPartitions("part", "key")
                .mapInArrow(_link_leaders(1 - reach * distance, 1 - distance), "path long, key long, leader long"))

    leaves = classes.select("key", F.explode(F.array_distinct("paths")).alias("path"))
    met = leaves.groupBy("path").count().where("count > 1").select(
        "path", F.ceil(F.col("count") / block_classes).alias("parts"))
    links = stored(linked(leaves.join(met, "path").select(
        "path", "key", F.xxhash64("path", F.pmod(F.xxhash64("key"), "parts")).alias("part"),
        (F.col("parts") > 1).alias("split")), reach=2.5), "leaf-links")
    # Two similar texts in different parts lie within three distances by way of their leaders.
    leaders = links.where("key = leader").select("path", "key", F.col("path").alias("part"), F.lit(False).alias("split"))
    loose = links.where("key != leader").union(linked(leaders, reach=3.5)).select("key", "leader")
    groups = components(loose).withColumnsRenamed({"node": "key", "root": "group"})

    # Groups are checked in tiles of bounded size; each pair of a large group's parts is a tile.
    sizes = groups.groupBy("group").agg((F.count(F.lit(1)) / block_classes + 1).cast("int").alias("parts"))
    member = groups.join(sizes, "group").join(classes.drop("sketch", "paths"), "key").withColumn(
        "side", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    tiles = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "tile", F.xxhash64("group", F.least("side", "other"), F.greatest("side", "other"))).withColumn(
        "crossing", F.col("side") != F.col("other"))
    checked = stored(tiles.select("first.row", "key", "copies", "side", "crossing", "tile").join(docs.select("row", "text"), "row")
                     .repartition("tile").sortWithinPartitions("tile", "key")
                     .mapInArrow(_verify(shingle_words, similarity), "key long, near long, root long"), "checked")
    near = checked.groupBy("key").agg(F.sum("near").alias("near"))
    roots = components(checked.select("key", "root")).withColumnsRenamed({"node": "key"})
    joined = classes.select("key", "first", "copies").join(near, "key", "left").join(roots, "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    named = joined.groupBy("root").agg(F.min("first").alias("of_class"))
    found = joined.join(named, "root").select("key", "of_class", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.col("key").isNull()
    return measured.select("row", "doc_id", "key").join(found, "key", "left").select(
        "row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("of_class.doc_id")).alias("class_id"),
        F.when(alone, F.col("row")).otherwise(F.col("of_class.row")).alias("class_row"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate class, one with the smallest id."""
    number = free_name(docs, "row")
    docs = _numbered(docs, number)
    rows = docs.select(F.col(number).alias("row"), F.col("doc_id").cast("long"), "text")
    repeats = classes_of_rows(rows, **settings).where("row != class_row").select(F.col("row").alias(number))
    return docs.join(repeats, number, "left_anti").drop(number)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(table(spark, folder, "documents"))
