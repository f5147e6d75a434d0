"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A repaired conversation has the role initials ``(s?(ua)+)?``: an opening system turn if there is
one, then user and assistant in turn. Every turn is kept, given another role or deleted, and
empty turns may be inserted; each edit has a price. An audit is the list of edits, one letter each.

The cheapest edits come from a graph: a node is a place between turns and the role before it, an
arc is an edit. Costs to the end are joined by doubling, as products of small (min, +) matrices.
The arcs on cheapest ways are left, and their nodes are ranked by the first 1, 2, 4, ... letters
of their least audit. The ranks pick each node's arc, and doubled pointers then read off the
audit. All conversations of a batch go through these steps at once.

Only a few marks a turn are gathered per conversation. Texts stream past its finished audit, so
a conversation of any length needs no more memory for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, stored, whole_groups

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
EDITS = np.frombuffer(b"DIKR", dtype=np.uint8)
WHITE = " \t\n\x0b\x0c\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Roles before a place: 0 none, 1 system, 2 user, 3 assistant. _NEXT is the role that a turn made
# or renamed after them gets; _KEPT[role of the turn, role before] is where a kept turn leads.
_FAR = 1 << 29
_NEXT = np.array([2, 2, 3, 2])
_KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])
_ENDS = np.array([0, _FAR, _FAR, 0], dtype=np.int32)


def _after(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest costs of going through ``a`` and then ``b``, for stacks of 4 x 4 matrices."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), _FAR)


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Costs from role to role over insertions alone, and over them and one turn of each kind.

    A kind is the turn's role times 4, plus 2 if it must go, plus 1 if it is cut off.
    """
    insert = np.where(np.eye(4, dtype=bool), 0, _FAR)
    insert[np.arange(4), _NEXT] = INSERT
    inserts = _after(_after(insert, insert), insert)
    turns = np.full((16, 4, 4), _FAR)
    for kind in range(16):
        for before in range(4):
            turns[kind, before, before] = DELETE
            if not kind & 2:
                extra = CUT_OFF * (kind & 1)
                turns[kind, before, _NEXT[before]] = REROLE + extra
                if (to := _KEPT[kind >> 2, before]) >= 0:
                    turns[kind, before, to] = extra
    return inserts.astype(np.int32), _after(inserts, turns).astype(np.int32)


_INSERTS, _TURNS = _steps()


def _costs(kinds: np.ndarray, place: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Cheapest cost from every place and role to the end of its conversation."""
    ways = np.broadcast_to(_INSERTS, (len(last), 4, 4)).copy()
    ways[place] = _TURNS[kinds]
    reach, at = 1, np.arange(len(last))
    while (ahead := at[at + reach <= last]).size:
        ways[ahead] = _after(ways[ahead], ways[ahead + reach])
        reach *= 2
    return (ways + _ENDS).min(axis=2)


def least_audits(kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs and audits of conversations; ``kinds[first[i]:first[i + 1]]`` are the turns of one.

    Returns the cost of each, the letters of all audits and where each audit begins.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(kinds)) + owner
    starts = first[:-1] + np.arange(len(sizes))
    last = np.repeat(starts + sizes, sizes + 1)
    cost = _costs(kinds, place, last)

    # Nodes are place * 4 + role; heads[node, edit] is where an optimal arc leads, else -1.
    n = cost.size
    role = np.tile(np.arange(4), len(last))
    heads, to_end = np.full((n, 4), -1), cost.ravel()
    turn = (place[:, None] * 4 + np.arange(4)).ravel()
    kind, before = np.repeat(kinds, 4), role[turn]
    kept = _KEPT[kind >> 2, before]
    extra, may_stay = CUT_OFF * (kind & 1), kind & 2 == 0
    for edit, nodes, to, price, allowed in (
            (0, turn, turn + 4, DELETE, True),
            (1, np.arange(n), np.arange(n) - role + _NEXT[role], INSERT, True),
            (2, turn, turn + 4 - before + kept, extra, may_stay & (kept >= 0)),
            (3, turn, turn + 4 - before + _NEXT[before], REROLE + extra, may_stay)):
        best = allowed & (to_end[nodes] == to_end[to] + price)
        heads[nodes[best], edit] = to[best]

    # An audit's end points to itself and ranks first.
    arcs, done = heads >= 0, (heads < 0).all(axis=1)
    edit = arcs.argmax(axis=1)
    jump = np.where(done, np.arange(n), heads[np.arange(n), edit])
    rank = np.where(done, 0, edit + 1)
    while not done[jump].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    edit = np.where(arcs, np.arange(4) * (rank.max() + 1) + rank[heads], np.iinfo(np.int64).max).argmin(axis=1)

    jumps = [np.where(done, np.arange(n), heads[np.arange(n), edit])]
    while not done[jumps[-1]].all():
        jumps.append(jumps[-1][jumps[-1]])
    on_way, step, of = starts * 4, np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
    on_way, step, of = (x[~done[starts * 4]] for x in (on_way, step, of))
    for level in reversed(range(len(jumps))):
        ahead = jumps[level][on_way]
        live = ~done[ahead]
        on_way = np.concatenate([on_way, ahead[live]])
        step = np.concatenate([step, step[live] + (1 << level)])
        of = np.concatenate([of, of[live]])
    order = np.lexsort((step, of))
    return cost[starts, 0], EDITS[edit[on_way[order]]], np.searchsorted(of[order], np.arange(len(sizes) + 1))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with what their order and repair depend on; a null role or text reads as one space."""
    end = F.rtrim("text", F.lit(WHITE))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).select(
        "*", F.xxhash64("role", "text").alias("same"), (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))


def _together(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one partition, in order; equal turns in a fixed order."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "same")


def _plan(batch: pa.RecordBatch) -> list[pa.Array]:
    conv, turn = column(batch, "conv_id"), column(batch, "turn")
    codes = conv.dictionary_encode("encode").indices.to_numpy()
    new = np.diff(codes, prepend=-1) != 0
    starts = np.flatnonzero(new)
    first = np.append(starts, len(codes))

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), starts)

    known = turn.is_valid().to_numpy(zero_copy_only=False)
    at = turn.fill_null(0).to_numpy()
    fresh = known & (new | (np.diff(at, prepend=0) != 0) | ~np.roll(known, 1))
    n_known = total(known)
    lowest = at[np.minimum(first[1:] - n_known, len(at) - 1)]
    gaps = np.where(n_known > 0, at[first[1:] - 1] - lowest + 1 - total(fresh), 0)

    blank, cut_off = (column(batch, c).to_numpy(zero_copy_only=False) for c in ("blank", "cut_off"))
    same = column(batch, "same").to_numpy()
    order = np.lexsort((np.arange(len(same)), same, codes))
    repeated = np.zeros(len(same), dtype=bool)
    repeated[order[1:]] = (np.diff(same[order]) == 0) & (np.diff(codes[order]) == 0)
    repeated &= ~blank
    cut_off = cut_off & ~blank & ~repeated
    initial = column(batch, "initial").to_numpy()
    legal = np.isin(np.roll(initial, 1) * 4 + initial, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])

    kinds = initial * 4 + 2 * (blank | repeated) + cut_off
    cost, letters, begins = least_audits(kinds, first)
    audits = pa.LargeStringArray.from_buffers(len(cost), pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(letters))
    numbers = [gaps, total(blank), total(repeated), total(cut_off), total(~legal & ~new), cost.astype(np.int64)]
    return [conv.take(pa.array(starts)), *map(pa.array, numbers), audits.cast(pa.string())]


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the turns that are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` pairs of
    neighbours, and the ``cost`` and ``audit`` of the cheapest repair.

    Turns follow each other by ``turn``, nulls first, then by role and by a hash of the text. A
    turn's first fault counts: no character but white space; role and text seen earlier; a last
    character other than ``.``, ``!`` or ``?``. Blank and repeated turns must go. An audit holds a
    letter per edit: Keep, Rerole, Delete, Insert; among equally cheap ones the alphabetically
    least is taken. A null ``conv_id`` is a conversation of its own; no turns, no row.
    """
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(0))
    marks = _marked(turns).withColumn("initial", F.when(F.col("role") == "", 0).otherwise(initial).cast("long"))
    schema = fields(turns, "conv_id", **dict.fromkeys(COUNTS, "long"), audit="string")
    names = schema.names

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "conv_id"):
            yield pa.RecordBatch.from_arrays(_plan(batch), names=names)

    return _together(marks.drop("text")).mapInArrow(plan, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leave: ``conv_id``, ``place`` from 1, ``role``, ``text``, ``edit``.

    The turns of a conversation follow each other within one partition.
    """
    audits = plans.selectExpr("conv_id", "audit")
    marks = _marked(turns).select("conv_id", "turn", "role", "text", "same")
    rows = _together(marks.unionByName(audits, allowMissingColumns=True), F.col("audit").isNull())
    schema = fields(turns, "conv_id", place="long", role="string", text="string", edit="string")
    roles = ["", "", "user", "assistant"]

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, before, place = None, "", 0, 0, 0

        def insert() -> Iterator[tuple]:
            nonlocal at, before, place
            while audit[at:at + 1] == "I":
                at, before, place = at + 1, int(_NEXT[before]), place + 1
                yield conv, place, roles[before], "", "inserted"

        def step(row: dict) -> Iterator[tuple]:
            nonlocal conv, audit, at, before, place
            if row["audit"] is not None:
                yield from insert()
                conv, audit, at, before, place = row["conv_id"], row["audit"], 0, 0, 0
                return
            yield from insert()
            edit, role, at = audit[at], row["role"], at + 1
            if edit == "D":
                return
            before = int(_NEXT[before]) if edit == "R" or role[0] != "s" else 1
            place += 1
            yield conv, place, roles[before] if edit == "R" else role, row["text"], "reroled" if edit == "R" else "kept"

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=kinds)

        kinds = None
        for batch in batches:
            kinds = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()),
                               ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
            yield batch_of([out for row in batch.to_pylist() for out in step(row)])
        if kinds:
            yield batch_of(list(insert()))

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(edits, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns, as lines ``role:text`` joined by a line feed.

    ``turns`` must hold each conversation together and in order, as ``repaired_turns`` returns it.
    """
    schema = fields(turns, "conv_id", repaired_sha256="string")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, kind = None, None, pa.null()
        for batch in batches:
            ids, found, kind = [], [], batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if row["place"] == 1:
                    if digest:
                        ids.append(conv)
                        found.append(digest.hexdigest())
                    conv, digest = row["conv_id"], sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], names=schema.names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=schema.names)

    return turns.select("conv_id", "place", "role", "text").mapInArrow(digests, schema)


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The plan of every conversation in ``ids`` (a column ``conv_id``) and the digest of its repaired
    turns. One without turns has zeros, an empty audit and the digest of an empty text."""
    plans = stored(repair_plans(turns), "plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    out = ids.select("conv_id").distinct()
    for found in (plans, digests):
        found = found.withColumnRenamed("conv_id", "found_id")
        out = out.join(found, out["conv_id"].eqNullSafe(found["found_id"]), "left").drop("found_id")
    return out.fillna(0, list(COUNTS)).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
