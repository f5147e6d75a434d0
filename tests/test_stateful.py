"""Stored tables: reruns replace, reloads replace a day, merges are idempotent and resumable."""

from pyspark.sql import functions as F

from feedworks.plans import bid_store as S
from feedworks.plans import bids as B
from feedworks.plans import loads as L
from feedworks.plans.bid_report import run_bid_report

from .builders import bid, bid_lines, flights, motels, rates
from .support import bag

MOTEL = "0000007,Sea View,PT,http://motels.example/7,quiet, near the beach"


def test_flight_load_rerun_replaces(spark, tmp_path):
    f = flights(spark, (2007, 6, "C", "1", "A", "B", 0, 0, 1), (2007, None, "C", "2", "A", "B", 0, 0, 1),
                (2007, 6, "C", "1", "A", "B", 0, 0, 1))
    path = str(tmp_path / "flights")
    L.load_flights(f, path)
    L.load_flights(f, path)
    stored = spark.read.parquet(path)
    got = sorted((r.month or 0, r.n) for r in L.rows_per_partition(stored, "month").collect())
    assert got == [(0, 1), (6, 2)]
    assert L.preview(stored, 5).count() == 3


def test_impression_day_reload_replaces_only_that_day(spark, tmp_path):
    files = {}
    for name, visitors in [("imp.20140606.txt", ["v1", "v2"]), ("imp.20140607.txt", ["v3"])]:
        files[name] = str(tmp_path / "in" / name)
        spark.createDataFrame([(v,) for v in visitors], "visitor_id string") \
            .write.parquet(files[name])
    path = str(tmp_path / "imp")
    L.load_impression_files(spark, files, path)
    L.load_impression_files(spark, {"imp.20140606.txt": files["imp.20140606.txt"]}, path)
    got = sorted(tuple(r) for r in L.day_counts(spark, path).collect())
    assert got == [("2014-06-06", 2), ("2014-06-07", 1)]


def test_parquet_inputs_rerun_overwrites(spark, tmp_path):
    lines = bid_lines(spark, bid("0000007", "10-01-02-2016", us="1"), "0000007,x,ERROR_A")
    m, r = motels(spark, MOTEL, MOTEL), rates(spark, ("x", "Euro", "EUR", 1.0))
    for _ in range(2):
        paths = L.bid_inputs_to_parquet(lines, m, r, str(tmp_path / "p"))
    got = dict(tuple(x) for x in L.written_rows(spark, paths).collect())
    assert got == {"bids": 2, "motels": 1, "rates": 1}
    ranked = L.best_bids_from_parquet(spark, paths).collect()
    assert [(x.losa, x.price) for x in ranked] == [("US", 0.87)]


def _store_inputs(spark):
    lines = [("bids-20160101-p000.txt", 1, bid("0000007", "10-01-01-2016", us="1.0")),
             ("bids-20160101-p000.txt", 2, bid("0000007", "11-01-01-2016", mx="1.0")),
             ("bids-20160102-p000.txt", 1, bid("0000007", "11-02-01-2016", us="2.0")),
             # filed a day late: updates the older hour with a better price
             ("bids-20160102-p000.txt", 2, bid("0000007", "10-01-01-2016", ca="1.5")),
             # equal price, preferred market
             ("bids-20160103-p000.txt", 1, bid("0000007", "11-01-01-2016", us="1.0")),
             ("bids-20160103-p000.txt", 2, "0000007,11-01-01-2016,ERROR_X")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return df, motels(spark, MOTEL), rates(spark, ("x", "Euro", "EUR", 1.0))


def _land(lines, folder, *names):
    for name in names:
        lines.where(F.col("file_name") == name).select("line").write.mode("append").text(str(folder))


def test_store_merges_once_resumes_and_equals_batch(spark, tmp_path):
    lines, m, r = _store_inputs(spark)
    store, landing, done = (str(tmp_path / x) for x in ("store", "landing", "done"))

    def rows():
        return bag(tuple(x) for x in S.current_table(spark, store).collect())

    _land(lines, landing, "bids-20160101-p000.txt")
    S.merge_landed_files(spark, landing, store, done, m, r)
    first = rows()
    # A stop after the first file; resuming merges the rest, one at a time.
    _land(lines, landing, "bids-20160102-p000.txt", "bids-20160103-p000.txt")
    S.merge_landed_files(spark, landing, store, done, m, r, files_at_once=1)
    before = rows()
    again = lines.where(F.col("file_name") == "bids-20160102-p000.txt")
    S.merge_bid_lines(again, store, B.motel_directory(m), B.exchange_rates_eur(r))
    S.merge_landed_files(spark, landing, store, done, m, r)
    expected = bag(tuple(x) for x in B.best_bids(B.parsed_bids(lines), m, r).collect())
    assert first != before == rows() == expected
    assert sorted((x.bid_date, x.losa, x.price) for x in S.current_table(spark, store).collect()) == [
        ("2016-01-01 10:00", "CA", 1.305), ("2016-01-01 11:00", "US", 0.87),
        ("2016-01-02 11:00", "US", 1.74)]


def test_bid_report_round_trip(spark, tmp_path):
    (tmp_path / "bids").mkdir()
    (tmp_path / "bids" / "b1.txt").write_text(
        bid("0000007", "10-01-01-2016", us="2.0") + "\n" + "0000007,10-01-01-2016,ERROR_A\n"
        + bid("0000007", "11-01-01-2016", us="1.49") + "\n")
    (tmp_path / "motels.txt").write_text(MOTEL + "\n")
    (tmp_path / "rates.csv").write_text("10-01-01-2016,Euro,EUR,1.0\n11-01-01-2016,Euro,EUR,1\n")
    out = str(tmp_path / "out")
    for _ in range(2):
        got = run_bid_report(spark, str(tmp_path / "bids"), str(tmp_path / "motels.txt"),
                             str(tmp_path / "rates.csv"), out).collect()
    assert sorted(tuple(x) for x in got) == [
        ("aggregated", "0000007,Sea View,2016-01-01 10:00,US,2.0"),
        ("aggregated", "0000007,Sea View,2016-01-01 11:00,US,1.49"),
        ("erroneous", "10-01-01-2016,ERROR_A,1")]


def test_empty_inputs_give_empty_results(spark, tmp_path):
    empty_lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    m, r = motels(spark, MOTEL), rates(spark, ("x", "Euro", "EUR", 1.0))
    store = str(tmp_path / "store")
    S.merge_bid_lines(empty_lines, store, B.motel_directory(m), B.exchange_rates_eur(r))
    assert S.current_table(spark, store).collect() == []
    assert L.day_counts(spark, str(tmp_path / "nothing")).collect() == []
    paths = L.bid_inputs_to_parquet(empty_lines, spark.createDataFrame([], "line string"),
                                    r.limit(0), str(tmp_path / "p"))
    assert {x.name: x.n for x in L.written_rows(spark, paths).collect()} == {
        "bids": 0, "motels": 0, "rates": 0}
