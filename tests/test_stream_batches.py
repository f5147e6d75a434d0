"""Streams take in many small files at once, and their tables stay in few files."""

import pytest
from pyspark.sql.types import StructType

from feedworks.plans import bid_store
from feedworks.streaming import ads, impressions, messages
from feedworks.streaming import bids as bid_streams

from .builders import bid, motels, rates

MOTEL = "0000007,Sea View,PT,http://motels.example/7,quiet"
IMPRESSIONS = ("bid_id string, log_type int, visitor_id string, advertiser_id int, timestamp string, paying_price string, "
               "source_file string, city_id int, user_agent string")


def _batches(tmp_path, checkpoint="checkpoint"):
    return len(list((tmp_path / "state" / checkpoint / "commits").glob("[0-9]*")))


def _land_bids(tmp_path, files):
    (tmp_path / "landing").mkdir()
    for i in range(files):
        line = bid("0000007", f"10-{i % 28 + 1:02}-01-2016", us="1.0")
        (tmp_path / "landing" / f"b{i}.txt").write_text(f"{line}\n0000007,10-01-01-2016,ERROR_A\n")
    return str(tmp_path / "landing"), str(tmp_path / "state")


def _land_impressions(spark, tmp_path):
    rows = [(f"b{i}", 1 + i % 2, "v", 1, f"201406061{i % 10}0000000", "5", "imp.20140606.txt", 1, "Chrome") for i in range(12)]
    spark.createDataFrame(rows, IMPRESSIONS).repartition(12).write.parquet(str(tmp_path / "landing"))
    return str(tmp_path / "landing"), str(tmp_path / "state"), StructType.fromDDL(IMPRESSIONS)


def test_error_counts_take_many_files_in_one_batch(spark, tmp_path):
    got = bid_streams.run_error_counts(spark, *_land_bids(tmp_path, 60)).collect()
    assert [tuple(r) for r in got] == [("10-01-01-2016", "ERROR_A", 60)]
    assert _batches(tmp_path) == 1


def test_best_bids_keep_one_file_per_day(spark, tmp_path):
    lookups = motels(spark, MOTEL), rates(spark, ("x", "Euro", "EUR", 1.0))
    assert bid_streams.run_best_bids(spark, *_land_bids(tmp_path, 28), *lookups).count() == 28
    with (tmp_path / "landing" / "more.txt").open("w") as more:
        more.writelines(f"{bid(f'{m:07}', '10-01-01-2016', us='1.0')}\n" for m in range(50))
    bid_streams.run_best_bids(spark, str(tmp_path / "landing"), str(tmp_path / "state"), *lookups)
    assert all(len(list(day.glob("part-*"))) == 1 for day in (tmp_path / "state" / "table").glob("part=*"))


def test_merged_bids_keep_one_file_per_day(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    lines = [f"{m:07},Inn {m},PT,http://motels.example/{m},quiet" for m in range(50)]
    (tmp_path / "landing" / "b.txt").write_text("".join(f"{bid(f'{m:07}', '10-01-01-2016', us='1.0')}\n" for m in range(50)))
    store = tmp_path / "store"
    bid_store.merge_landed_files(spark, str(tmp_path / "landing"), str(store), str(tmp_path / "merged"),
                                 motels(spark, *lines), rates(spark, ("x", "Euro", "EUR", 1.0)))
    assert bid_store.current_table(spark, str(store)).count() == 50
    assert len(list(store.glob("day=*/part-*"))) == 1


def test_bids_merge_many_files_at_once(spark, tmp_path):
    landing, _ = _land_bids(tmp_path, 120)
    store, done = tmp_path / "store", tmp_path / "state" / "merged"
    bid_store.merge_landed_files(spark, landing, str(store), str(done), motels(spark, MOTEL),
                                 rates(spark, ("x", "Euro", "EUR", 1.0)))
    assert bid_store.current_table(spark, str(store)).count() == 28
    assert _batches(tmp_path, "merged") == 1


def test_running_totals_take_many_files_in_one_batch(spark, tmp_path):
    schema = "topic string, shard int, position long, key string, value string, sent_at timestamp_ntz"
    rows = [("t", 0, i, str(i), "1", None) for i in range(12)]
    spark.createDataFrame(rows, schema).repartition(12).write.parquet(str(tmp_path / "landing"))
    got = messages.run_running_total(spark, str(tmp_path / "landing"), str(tmp_path / "state"), StructType.fromDDL(schema), every=6)
    assert sorted(map(tuple, got.collect())) == [("t", 0, 1), ("t", 6, 7)]
    assert _batches(tmp_path) == 1


@pytest.mark.parametrize("run", [impressions.run_top_visitor_ids, ads.run_ad_pacing, ads.run_click_check])
def test_impressions_take_many_files_in_one_batch(spark, tmp_path, run):
    assert run(spark, *_land_impressions(spark, tmp_path)).count() > 0
    # The delivery counts may add a batch without rows, which forgets old ids.
    assert _batches(tmp_path) <= (2 if run is ads.run_ad_pacing else 1)


def test_city_counts_take_many_files_in_one_batch(spark, tmp_path):
    cities = spark.createDataFrame([(1, "Lisbon")], "city_id int, city string")
    got = impressions.run_city_agent_counts(spark, *_land_impressions(spark, tmp_path), cities)
    assert {r.n for r in got.collect()} == {12}
    assert _batches(tmp_path) == 1
