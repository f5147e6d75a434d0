"""Conversation repair against an exhaustive search for the cheapest edits. All turns are made up."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from feedworks.llm.conversations import repair_plans, repair_report, repaired_turns

WHITE = " \t\n\x0b\x0c\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def repair(turns):
    """Report of one conversation from its turns in order; ways are (cost, audit, lines) by last role."""
    seen, numbers, counts, kinds = set(), [t for t, _, _ in turns if t is not None], [0, 0, 0], []
    for _, role, text in turns:
        body = text.strip(WHITE)
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(fault)
        if fault is not None:
            counts[fault] += 1

    def least(ways):
        best = {}
        for last, way in ways:
            best[last] = min(way, best.get(last, way), key=lambda w: w[:2])
        return best

    def inserted(ways):
        for _ in range(4):
            ways = least([*ways.items(), *((NEXT[q], (c + 3, a + "I", o + [NAMES[NEXT[q]] + ":"]))
                                           for q, (c, a, o) in ways.items())])
        return ways

    ways = {"": (0, "", [])}
    for (_, role, text), fault in zip(turns, kinds):
        steps = []
        for last, (cost, audit, lines) in inserted(ways).items():
            steps.append((last, (cost + 4, audit + "D", lines)))
            if fault in (0, 1):
                continue
            extra, initial, to = 3 * (fault == 2), role[:1], NEXT[last]
            if initial == to or (initial == "s" and last == ""):
                steps.append((initial, (cost + extra, audit + "K", lines + [f"{role}:{text}"])))
            steps.append((to, (cost + 3 + extra, audit + "R", lines + [f"{NAMES[to]}:{text}"])))
        ways = least(steps)
    ways = inserted(ways)
    cost, audit, lines = min((ways[q] for q in ("", "a") if q in ways), key=lambda w: w[:2])
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed=4):
    rng, turns = random.Random(seed), {}
    for conv in [*range(150), None]:
        turn, rows = rng.randint(-2, 5), []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 20]) if conv != 7 else 2000):
            turn += rng.choice([1, 1, 1, 2])
            rows.append((turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                         rng.choice(["Hello.", "Hi", "", "  \t", "ok!", "no?  ", "é", f"{rng.random()}."])))
            if rng.random() < 0.1:
                rows.append(rows[-1])
        if conv == 3:
            rows = [(None, *rows[0][1:])]
        turns[conv] = rows
    return turns


def frame(spark, turns):
    return spark.createDataFrame([(c, *r, "old") for c, rows in turns.items() for r in rows], SCHEMA).repartition(5)


def test_repairs_are_the_cheapest(spark):
    turns = made_up()
    rows = frame(spark, turns)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows, rows).collect()}
    assert got == {conv: repair(rows) for conv, rows in turns.items()}


def test_repaired_turns_alternate(spark):
    rows = frame(spark, made_up(9))
    repaired = repaired_turns(rows, repair_plans(rows)).orderBy("conv_id", "place").collect()
    initials = {}
    for r in repaired:
        initials[r.conv_id] = initials.get(r.conv_id, "") + r.role[0]
        assert r.place == len(initials[r.conv_id]) and (r.edit == "inserted") == (r.text == "")
    assert all(x.removeprefix("s") == "ua" * (len(x) // 2) for x in initials.values())


def test_nulls_and_missing_conversations(spark):
    rows = spark.createDataFrame([(1, None, None, None), (1, 2, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    report = {r.conv_id: r for r in repair_report(rows, rows.union(rows.withColumn("conv_id", F.lit(2)))).collect()}
    assert (report[1].blank, report[1].illegal, report[1].cost, report[1].audit) == (1, 1, 7, "DKI")
    assert tuple(report[2])[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert repair_report(rows.limit(0), rows.limit(0)).collect() == []
