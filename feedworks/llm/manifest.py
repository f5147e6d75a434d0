"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document is a leaf. The leaves of a source, in order of ``doc_id``, are hashed together in
runs of 16 until one digest is left; the digests of all sources are joined to one root in the
same way. Whoever holds a document, its proof (the digests beside its way to the root) and the
root can tell whether the document is unchanged, without the other documents.

A tree is cut into superblocks of 4096 nodes. A superblock's top needs only its own nodes, so a
source of any size is reduced by many tasks. Then the nodes outside a superblock that its proofs
need, at most 15 a level, are cogrouped with its leaves, and one task finishes all its proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import stored

RUN = 16
HEIGHT = 3
BLOCK = RUN ** HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "before array<string>, after array<string>, subroot string, root string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(columns: Sequence[str]) -> Column:
    """Digest of a row; each value carries its length, so no two rows read alike."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place within ``tree`` by ``order`` from 0, and the tree's size ``n``.

    Rows are sorted across partitions, so a tree may span many; only row counts per tree and
    partition are summed up.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, "leaves").withColumn("part", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    starts = counts.selectExpr(
        "tree", "part", "first - sum(rows) OVER (PARTITION BY tree ORDER BY part) + rows AS start",
        "sum(rows) OVER (PARTITION BY tree) AS n")
    return rows.join(starts, ["tree", "part"]).withColumn("pos", F.expr("at - start")).drop("at", "part", "start")


def _levels(digests: list[str], n: int) -> list[list[str]]:
    """The levels of a superblock from its nodes up to its top; ``n`` is the size of its tree."""
    levels, width = [digests], n
    while width > 1 and len(levels) <= HEIGHT:
        below, width = levels[-1], -(-width // RUN)
        levels.append([_hash("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every superblock, as the nodes of smaller trees."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        n = int(block["n"].iloc[0])
        digest = _levels(block["digest"].tolist(), n)[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1].tolist(), "pos": [int(block["pos"].iloc[0]) // BLOCK],
                             "n": [-(-n // BLOCK)], "digest": [digest]})

    light = nodes.select("tree", "pos", "n", "digest")
    return light.groupBy("tree", F.expr(f"pos div {BLOCK}").alias("block")).applyInPandas(
        top, "tree string, pos long, n long, digest string")


def _ways(levels: list[list[str]], above: pd.Series) -> list[tuple[list[str], list[str]]]:
    """For each node of a superblock, the digests before and after its way to the root, by level."""
    ways = []
    for i in range(len(levels[0])):
        before, after = [], []
        for level in levels[:-1]:
            at = i % RUN
            run = level[i - at:i - at + RUN]
            before.append("".join(run[:at]))
            after.append("".join(run[at + 1:]))
            i //= RUN
        ways.append((before + list(above["before"]), after + list(above["after"])))
    return ways


def _exchange(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Cogroup each superblock with the way from its top to the root and finish its nodes."""

    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        above = above.iloc[0]
        return finish(block, _ways(_levels(block["digest"].tolist(), int(block["n"].iloc[0])), above), above)

    blocks = nodes.withColumn("block", F.expr(f"pos div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(run, schema)


def _node_ways(nodes: DataFrame, above: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The superblocks of ``nodes`` with their ways to the root, and the root of every tree.

    ``above`` maps the roots of the trees, where they are known, to ways that lead on from them.
    """
    tops = [stored(_tops(nodes), "tops")]
    while not tops[-1].where("n > 1").isEmpty():
        tops.append(stored(_tops(tops[-1]), "tops"))
    roots = tops.pop()
    if above is None:
        none = F.array().cast("array<string>")
        outer = roots.select("tree", "pos", none.alias("before"), none.alias("after"),
                             F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    else:
        outer = roots.select("tree", "pos", F.col("digest").alias("subroot")).join(above(roots), "tree")

    def ways(block, found, above):
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "before": [b for b, _ in found],
                             "after": [a for _, a in found], "subroot": above["subroot"], "root": above["root"]})

    for level in reversed(tops):
        outer = stored(_exchange(level, outer, ways, f"tree string, pos long, {_PATH}"), "ways")
    return outer


def _source_ways(roots: DataFrame) -> DataFrame:
    """The way from the root of every source to the root of all."""
    nodes = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")

    def ways(block, found, above):
        return pd.DataFrame({"tree": block["name"], "before": [b for b, _ in found], "after": [a for _, a in found],
                             "root": above["root"]})

    return _exchange(nodes, _node_ways(nodes, None), ways,
                     "tree string, before array<string>, after array<string>, root string")


def dataset_manifest(docs: DataFrame, received: str = "text", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof``,
    ``folded_root``.

    ``proof`` joins the digests beside the way from the leaf to the root, level by level.
    ``folded_root`` is the root that this proof gives for the document with its text taken from
    the column ``received``; it equals ``root`` only if that text is the one in ``text``.

    A null differs from an empty text. A null source is a source of its own, before all others;
    a null ``doc_id`` comes before all others of its source. Rows with one ``doc_id`` are leaves
    each, in the order of their digests. An empty table gives no rows. Other columns of ``docs``
    don't matter.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), "doc_id",
        _leaf(columns).alias("digest"),
        (_leaf([received if c == "text" else c for c in columns])).alias("received"))
    leaves = _numbered(leaves, "doc_id", "digest", "received")

    def prove(block, found, above):
        folded = []
        for node, (before, after) in zip(block["received"], found):
            for left, right in zip(before, after):
                node = _hash(left + node + right)
            folded.append(node)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": above["subroot"],
                             "root": above["root"], "folded_root": folded,
                             "proof": ["".join(b + a for b, a in zip(*way)) for way in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _exchange(leaves, _node_ways(leaves, _source_ways), prove,
                     f"doc_id {kind}, leaf string, subroot string, root string, folded_root string, proof string")
