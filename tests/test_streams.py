"""Streams equal their batch results across a stop and a restart."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.plans import bids as B
from feedworks.plans.messages import running_total
from feedworks.streaming import bids as SB
from feedworks.streaming import logs as SL
from feedworks.streaming import messages as SM

from .builders import bid, motels, rates
from .support import bag

MOTEL = "0000007,Sea View,PT,http://motels.example/7,quiet, near the beach"


def _land(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines))


def test_bid_streams_resume_and_equal_batch(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    files = {
        "b1.txt": [bid("0000007", "10-01-01-2016", us="1.0"), "0000007,10-01-01-2016,ERROR_A"],
        "b2.txt": [bid("0000007", "10-01-01-2016", ca="1.5"), "0000007,10-01-01-2016,ERROR_A"],
        "b3.txt": [bid("0000007", "11-01-01-2016", mx="0.7"), "0000007,11-01-01-2016,ERROR_B"],
    }
    m, r = motels(spark, MOTEL), rates(spark, ("x", "Euro", "EUR", 1.0))
    _land(landing, "b1.txt", files["b1.txt"])
    SB.run_error_counts(spark, str(landing), state + "/errors")
    SB.run_best_bids(spark, str(landing), state + "/best", m, r)
    _land(landing, "b2.txt", files["b2.txt"])
    SB.run_error_counts(spark, str(landing), state + "/errors")
    SB.run_best_bids(spark, str(landing), state + "/best", m, r)
    _land(landing, "b3.txt", files["b3.txt"])
    errors = SB.run_error_counts(spark, str(landing), state + "/errors")
    best = SB.run_best_bids(spark, str(landing), state + "/best", m, r)
    all_lines = spark.createDataFrame([(l,) for ls in files.values() for l in ls], "line string")
    parsed = B.parsed_bids(all_lines)
    assert bag(tuple(x) for x in errors.collect()) == bag(
        tuple(x) for x in B.bid_error_counts(parsed).collect())
    assert bag(tuple(x) for x in best.collect()) == bag(
        tuple(x) for x in B.best_bids(parsed, m, r).collect())


def test_log_ingest_rolls_files_exactly_once(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    lines = [f"line {i}" for i in range(23)] + ["", "  \t "]
    _land(landing, "app-1.log", lines)
    SL.ingest_logs(spark, str(landing), state + "/out", state + "/cp", max_lines_per_file=10)
    SL.ingest_logs(spark, str(landing), state + "/out", state + "/cp", max_lines_per_file=10)
    written = [p for p in (tmp_path / "state" / "out").glob("part-*")]
    assert len(written) == 3
    assert bag((r.line,) for r in SL.ingested_lines(spark, state + "/out").collect()) == bag(
        (line,) for line in lines)


def test_longest_word_stream(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    _land(landing, "a.log", ["abcde ééé", "zz"])
    SL.run_longest_word(spark, str(landing), state)
    _land(landing, "b.log", ["aaaaaa bbbbbb"])
    got = SL.run_longest_word(spark, str(landing), state).collect()
    assert [tuple(r) for r in got] == [(6, "aaaaaa")]


def test_running_total_stream_ignores_redeliveries_across_restarts(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    schema = StructType.fromDDL("topic string, shard int, position long, key string, "
                                "value string, sent_at timestamp_ntz")
    rows = [("f", 0, p, str(k), str(v)) for p, (k, v) in enumerate(
        [(0, 0), (1, 1), (2, 1), (3, 2), (6, 8), (4, 3), (5, 5), (3, 2), ("k9", 1)])]

    def land(part, chunk):
        df = spark.createDataFrame(chunk, "topic string, shard int, position long, key string, "
                                          "value string").withColumn(
            "sent_at", F.lit(None).cast("timestamp_ntz"))
        df.write.mode("append").parquet(str(landing))

    land("c1", rows[:4])
    SM.run_running_total(spark, str(landing), state, schema, every=3)
    land("c2", rows[4:])
    got = SM.run_running_total(spark, str(landing), state, schema, every=3).collect()
    assert sorted(tuple(r) for r in got) == [("f", 0, 0), ("f", 3, 4), ("f", 6, 20)]
    assert spark.read.parquet(state + "/quarantine").count() == 1
    lines = {r.line for r in spark.read.parquet(state + "/report").collect()}
    assert "num - 6; sum - 20" in lines


def test_batches_replace_rows_and_may_run_twice(spark, tmp_path):
    from feedworks.streaming.sinks import current_rows, merge_batch

    folder, schema = str(tmp_path / "table"), StructType.fromDDL("k string, n long")
    assert current_rows(spark, folder, schema).collect() == []
    batches = [[("a", 1), ("b", 1), (None, 7)], [("a", 2)], [], [("c", 5), (None, 8)], [("b", 3)]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            merge_batch(spark.createDataFrame(rows, schema), number, folder, ["k"])
    got = {r.k: r.n for r in current_rows(spark, folder, schema).collect()}
    assert got == {"a": 2, "b": 3, "c": 5, None: 8}


@pytest.mark.parametrize("order", [(2, 10), (10, 2)])
def test_running_total_stream_keeps_the_first_delivery_in_any_order(spark, tmp_path, order):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    schema = StructType.fromDDL("topic string, shard int, position long, key string, value string, sent_at timestamp_ntz")
    values = {2: "5", 10: "99"}
    for shard in order:
        rows = [("t", shard, 0, "0", values[shard], None), ("t", shard, 1, "3", "1", None), ("t", shard, 2, str(-2**63), "4", None)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(landing))
        got = SM.run_running_total(spark, str(landing), state, schema, every=3)
    expected = running_total(spark.read.schema(schema).parquet(str(landing)), every=3)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) == [("t", 0, 9), ("t", 3, 10)]


def test_log_batches_are_bounded_by_bytes(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    for name, n in (("a.log", 10), ("b.log", 10), ("c.log", 10), ("d.log", 500)):
        _land(landing, name, ["0123456789"] * n)
    SL.ingest_logs(spark, str(landing), state + "/out", state + "/cp", max_bytes=250)
    assert SL.ingested_lines(spark, state + "/out").count() == 530
    sizes = []
    for batch in sorted((tmp_path / "state" / "cp" / "sources" / "0").glob("[0-9]*")):
        sizes.append(sum((landing / json.loads(line)["path"].rsplit("/", 1)[1]).stat().st_size
                         for line in batch.read_text().splitlines()[1:]))
    assert len(sizes) > 1 and all(size <= 250 or size == 5500 for size in sizes)


def test_running_total_stream_starting_with_undecodable_messages(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    schema = StructType.fromDDL("topic string, shard int, position long, key string, "
                                "value string, sent_at timestamp_ntz")

    def land(rows):
        spark.createDataFrame(rows, "topic string, shard int, position long, key string, "
                                    "value string").withColumn(
            "sent_at", F.lit(None).cast("timestamp_ntz")).write.mode("append").parquet(
            str(landing))

    # Made-up undecodable messages first, then decodable ones.
    land([("t", 0, 0, "k0", "1"), ("t", 0, 1, "1", "x")])
    first = SM.run_running_total(spark, str(landing), state, schema, every=2)
    assert first.collect() == []
    land([("t", 0, 2, "0", "5"), ("t", 0, 3, "2", "7")])
    got = sorted(tuple(r) for r in SM.run_running_total(spark, str(landing), state, schema,
                                                        every=2).collect())
    assert got == [("t", 0, 5), ("t", 2, 12)]
