"""Reusable operators on made-up rows, against brute-force answers."""

import random

import pytest
from pyspark.sql import functions as F

from feedworks.operators.diff import multiset_diff
from feedworks.operators.longest import longest_token
from feedworks.operators.running import running_total_at
from feedworks.plans import messages as M

from .support import bag


def test_multiset_diff_respects_multiplicity_and_nulls(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    right = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("d", 4)], "k string, v int")
    got = [tuple(r) for r in multiset_diff(left, right, ["k", "v"]).collect()]
    assert bag(got) == bag([("left", "a", 1), ("left", "c", 3), ("right", "d", 4),
                            ("right", "d", 4)])


def test_multiset_diff_emits_large_surpluses_in_chunks(spark):
    left = spark.range(250_001).select(F.lit("x").alias("k"))
    right = spark.range(1).select(F.lit("x").alias("k"))
    assert multiset_diff(left, right, ["k"]).count() == 250_000


def test_longest_token_bytes_ties_and_empty_cases(spark):
    lines = spark.createDataFrame([("abcde ééé",), ("\tzzzzzz\f",), ("aaaaaa",)], "line string")
    assert tuple(longest_token(lines).collect()[0]) == (6, "aaaaaa")
    blank = spark.createDataFrame([(" \t ",), ("",)], "line string")
    assert tuple(longest_token(blank).collect()[0]) == (0, "")
    none = spark.createDataFrame([], "line string")
    assert longest_token(none).collect() == []


def test_running_total_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for topic in ("t1", "t2"):
        for k in range(0, 3500):
            if rng.random() < 0.97:
                rows.append((topic, k, rng.randint(-10**6, 10**6)))
    df = spark.createDataFrame(rows, "topic string, key long, value long")
    got = bag(tuple(r) for r in running_total_at(df, "topic", "key", "value", 100,
                                                   fanout=4).collect())
    expected = []
    for topic in ("t1", "t2"):
        total = 0
        for t, k, v in sorted(r for r in rows if r[0] == topic):
            total += v
            if k % 100 == 0:
                expected.append((t, k, total))
    assert got == bag(expected)


def test_running_total_takes_the_first_delivery_at_any_position(spark):
    rows = [("t", 0, 2**50, "0", "4"), ("t", 1, 3, "0", "9"), ("t", 0, 2**63 - 1, "1", "-6"), ("t", 2, 0, "2", "5")]
    msgs = spark.createDataFrame(rows, "topic string, shard int, position long, key string, value string")
    got = sorted(tuple(r) for r in M.running_total(msgs.withColumn("sent_at", F.lit(None)), every=2).collect())
    assert got == [("t", 0, 4), ("t", 2, 3)]


@pytest.mark.parametrize("order", [(0, 1, 2), (0, 2, 1), (2, 1, 0)])
def test_running_total_may_pass_64_bits_between_reports(spark, order):
    rows = [("t", 1, 2**63 - 1), ("t", 2, 3), ("t", 3, -5)]
    df = spark.createDataFrame([rows[i] for i in order] + [("t", 10, 0)], "topic string, key long, value long")
    assert [r.total for r in running_total_at(df, "topic", "key", "value", 10).collect()] == [2**63 - 3]


def test_running_total_overflow_raises(spark):
    rows = [("f", 0, 0, "0", str(2**63 - 1)), ("f", 0, 1, "1", "1")]
    msgs = spark.createDataFrame(rows, "topic string, shard int, position long, key string, "
                                       "value string").withColumn("sent_at", F.lit(None)
                                                                  .cast("timestamp_ntz"))
    with pytest.raises(Exception, match="overflow"):
        M.running_total(msgs, every=1).collect()


def test_decoding_routes_bad_messages_aside(spark):
    # Made-up messages: keys and values that do and do not decode.
    rows = [("t", 0, 0, "0", "5"), ("t", 0, 1, "k1", "5"), ("t", 0, 2, "2", "7x"),
            ("t", 0, 3, "3", ""), ("t", 0, 4, "4", None), ("t", 0, 5, "5", "-9"),
            ("t", 1, 0, "0", "5")]
    msgs = spark.createDataFrame(rows, "topic string, shard int, position long, key string, "
                                       "value string").withColumn("sent_at", F.lit(None)
                                                                  .cast("timestamp_ntz"))
    good = sorted((r.key, r.value) for r in M.decoded_messages(msgs).collect())
    bad = sorted(r.position for r in M.undecodable_messages(msgs).collect())
    assert good == [(0, 5), (0, 5), (5, -9)] and bad == [1, 2, 3, 4]
    assert sorted(tuple(r) for r in M.keyed_records(msgs).collect()) == [
        ("t", "0", "5"), ("t", "5", "-9")]


def test_running_total_with_negative_keys(spark):
    rows = [("t", k, 1) for k in range(-2500, 2500)]
    df = spark.createDataFrame(rows, "topic string, key long, value long")
    got = sorted(tuple(r) for r in running_total_at(df, "topic", "key", "value", 1000).collect())
    assert got == [("t", k, k + 2501) for k in (-2000, -1000, 0, 1000, 2000)]
