"""Near-duplicate groups by SimHash fingerprints, found through deletion variants.

A fingerprint has 64 bits. Cut in two halves, fingerprints that differ in at most three bits have
a half that differs in at most one. So each half is indexed whole and once per bit with that bit
taken out: 66 keys. Fingerprints within reach of each other share a key, an equality join finds
them, and their full distance is then checked.

Equal fingerprints are merged before all else. Within a key, neighbours in sorted order are
linked first; that joins nearly all of a dense group at no more links than members. Afterwards
only members of different groups under one key are compared, so large groups of copies neither
meet pair by pair nor travel again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, free_name, map_texts, stored, table, whole_groups
from feedworks.llm.components import components
from feedworks.llm.words import text_buffer

SHINGLE = 3
DISTANCE = 3
SEED = 42
_PIECE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of the word shingles of a text in lower case, about a megabyte of text at a time."""
    words, total, at = [], 0, 0
    while at < len(text):
        gap = _SPACE.search(text, min(at + _PIECE, len(text)))
        to = gap.start() if gap else len(text)
        new = text[at:to].lower().split()
        words, total, at = words[1 - SHINGLE:] + new, total + len(new), to
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE))))
        yield np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
    if 0 < total < SHINGLE:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], dtype=np.uint64)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per run ``first[i]:first[i + 1]`` of hashes, the bits that more than half of them have."""
    sizes = np.diff(first)
    out = np.zeros(len(sizes), dtype=np.uint64)
    if not len(hashes):
        return out
    # Eight counters share a word, one per byte; pieces of at most 255 hashes can't overflow them.
    pieces = -(-sizes // 255)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    begins = first[owner] + 255 * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    runs = np.flatnonzero(pieces)
    run_begins = (np.cumsum(pieces) - pieces)[runs]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, begins)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), run_begins, axis=0)
        most = 2 * counts > sizes[runs, None]
        for byte in range(8):
            out[runs] |= most[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def with_fingerprint(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a long; texts without words have fingerprint 0."""
    docs = docs.drop(name)
    kept = docs.columns

    def prints(batch: pa.RecordBatch) -> dict:
        data, at = text_buffer(column(batch, "text"))
        found, first = [], [0]
        for i in range(batch.num_rows):
            own = list(shingle_hashes(data[at[i]:at[i + 1]].tobytes()))
            found += own
            first.append(first[-1] + sum(map(len, own)))
        hashes = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
        return {c: column(batch, c) for c in kept} | {
            name: majority_bits(hashes, np.array(first)).view(np.int64)}

    return map_texts(docs, fields(docs, *kept, **{name: "long"}), prints)


def _variants(prints: DataFrame) -> DataFrame:
    """Every fingerprint under its 66 keys: per half, the whole half and each bit taken out."""
    half = F.expr("shiftrightunsigned(print, 32 * (n div 33)) & 4294967295L")
    return prints.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(65)))).withColumn("half", half).withColumn(
        "key", F.expr("""shiftleft(cast(n AS long), 32) | CASE WHEN n % 33 = 32 THEN half
                         ELSE half & ~shiftleft(1L, n % 33) END""")).drop("n", "half")


def _compare(keys: np.ndarray, groups: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links between different groups under one key; rows are sorted by key and group."""
    links = []
    bounds = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1, append=keys[-1:] ^ 1))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own, bits = groups[lo:hi], prints[lo:hi].view(np.uint64)
        names, begins, sizes = np.unique(own, return_index=True, return_counts=True)
        if len(names) < 2:
            continue
        # The largest group needs no rows of its own: all others are compared with it.
        most = begins[sizes.argmax()]
        small = np.delete(np.arange(hi - lo), slice(most, most + sizes.max()))
        step = max(1, (1 << 20) // (hi - lo))
        for part in np.split(small, range(step, len(small), step)):
            near = np.bitwise_count(bits[part, None] ^ bits[None, :]) <= distance
            a, b = np.nonzero(near & (own[part, None] != own[None, :]))
            links.append(np.unique(np.sort(np.stack([own[part[a]], own[b]], axis=1), axis=1), axis=0))
    return np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), dtype=np.int64)


def _group_links(members: DataFrame, distance: int) -> DataFrame:
    """Pairs of groups with members that are near each other; ``members`` has print and root."""
    keyed = _variants(members)
    mixed = keyed.selectExpr("key", "root", "print", "min(root) OVER (PARTITION BY key) AS low",
                             "max(root) OVER (PARTITION BY key) AS high").where("low < high")
    mixed = mixed.select("key", "root", "print").sortWithinPartitions("key", "root")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "key"):
            found = _compare(*(c.to_numpy() for c in batch.columns), distance)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return mixed.mapInArrow(links, "a long, b long").distinct()


def _rooted(members: DataFrame, node: str, roots: DataFrame) -> DataFrame:
    """``members`` with ``node`` replaced by the root of its component, where it has one."""
    roots = roots.select(F.col("node").alias(node), F.col("root").alias("to"))
    return members.join(roots, node, "left").withColumn(node, F.coalesce("to", node)).drop("to")


def fingerprint_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``print`` and ``root`` for every distinct fingerprint: the smallest one that can be reached
    in steps of at most ``distance`` (up to three) differing bits."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves find fingerprints that differ in at most three bits")
    prints = stored(prints.select("print").distinct(), "prints")
    beside = _variants(prints).selectExpr("print AS a", "lag(print) OVER (PARTITION BY key ORDER BY print) AS b")
    roots = components(beside.where(f"bit_count(a ^ b) <= {distance}").distinct())
    members = stored(_rooted(prints.withColumn("root", F.col("print")), "root", roots), "members")
    return _rooted(members, "root", components(_group_links(members, distance)))


def similar_documents(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with ``fingerprint`` (16 hex digits) and ``component_id``.

    A text's fingerprint is the SimHash of its runs of three words in lower case, repeats
    included; a shorter text is one run, and one without words (null too) has fingerprint zero.
    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` among all that links lead to, null if none has
    one. Repeated rows stay and share a component. Columns named like the added ones are replaced.
    """
    docs = docs.drop("fingerprint", "component_id")
    bits, own = free_name(docs, "bits"), free_name(docs, "own")
    light = stored(with_fingerprint(docs, bits), "fingerprints")
    groups = stored(fingerprint_groups(light.select(F.col(bits).alias("print"))), "groups")
    least = light.groupBy(F.col(bits).alias("print")).agg(F.min("doc_id").alias("id")).join(groups, "print")
    ids = groups.join(least.groupBy("root").agg(F.min("id").alias("component_id")), "root")
    found = light.join(ids.select(F.col("print").alias(own), "component_id"), F.col(bits) == F.col(own))
    return found.select(*docs.columns, F.lpad(F.lower(F.hex(bits)), 16, "0").alias("fingerprint"), "component_id")


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the component of near duplicates that it belongs to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return similar_documents(docs).select("doc_id", "fingerprint", "component_id")
