"""Ad streams over made-up daily files, stopped and started again after each."""

from pyspark.sql.types import StructType

from feedworks.streaming.ads import run_ad_pacing, run_click_check

SCHEMA = ("bid_id string, log_type int, visitor_id string, advertiser_id int, timestamp string, paying_price string, "
          "source_file string")


def row(name, kind, visitor, stamp, day, price="5", advertiser=1):
    return (name, kind, visitor, advertiser, stamp.ljust(17, "0"), price, f"imp.201406{day:02}.txt")


def run_daily(spark, tmp_path, run, rows):
    """The result after each day's file; every run starts from the stored state alone."""
    landing, results = str(tmp_path / "landing"), []
    for day in sorted({r[-1] for r in rows}):
        spark.createDataFrame([r for r in rows if r[-1] == day], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        results.append(sorted(tuple(r) for r in run(spark, landing, str(tmp_path / "state"), StructType.fromDDL(SCHEMA)).collect()))
    return results


def test_clicks_find_their_ads_whichever_arrives_first(spark, tmp_path):
    rows = [row("a1", 1, "v", "2014060610", 6), row("c1", 2, "v", "2014060612", 6), row("c1", 2, "v", "2014060612", 6),
            row("a2", 1, "v", "2014060611", 7),                                           # filed late, fits better
            row("c2", 2, "v", "2014060711", 7), row("c3", 2, "v", "20140607110001", 7),   # 24 hours, one second more
            row("c4", 2, "null", "2014060711", 7), row("a4", 1, "null", "2014060711", 7),
            row("a6", 1, "w", "2014060809", 8), row("a5", 1, "w", "2014060809", 8), row("c5", 2, "w", "2014060809", 8),
            row("c6", 2, "w", "2014060809", 8, advertiser=2), row("c7", 2, "w", "2014060625", 8),
            row("a7", 1, "v", "20140607110001", 9)]                                       # filed two days late
    days = run_daily(spark, tmp_path, run_click_check, rows)
    assert [{r[0]: r[3] for r in day} for day in days] == [
        {"c1": "a1"}, {"c1": "a2", "c2": "a2", "c3": None, "c4": None},
        {"c1": "a2", "c2": "a2", "c3": None, "c4": None, "c5": "a5", "c6": None},
        {"c1": "a2", "c2": "a2", "c3": None, "c4": None, "c5": "a5", "c6": None}]
    aside = spark.read.parquet(str(tmp_path / "state" / "aside")).collect()
    assert sorted(r.bid_id for r in aside) == ["a7", "c7"]


def test_hours_are_published_once_when_final(spark, tmp_path):
    rows = [row("a", 1, "v", "2014060609", 6), row("a", 1, "v", "2014060609", 6), row("b", 1, "v", "2014060611", 6, "x"),
            row("c", 2, "v", "2014060611", 6, "7"), row("d", 1, "v", "2014060611", 6, "8"),
            row("e", 1, "v", "2014060623", 7), row("f", 1, "v", "2014060700", 7, "9"), row("g", 1, "v", "2014069900", 7)]
    first = [(1, "2014-06-06 09", 1, 0, 5, 5), (1, "2014-06-06 11", 2, 1, 8, 13)]
    assert run_daily(spark, tmp_path, run_ad_pacing, rows) == [first, [*first, (1, "2014-06-07 00", 1, 0, 9, 9)]]
    aside = spark.read.parquet(str(tmp_path / "state" / "aside")).collect()
    assert sorted(r.bid_id for r in aside) == ["e", "g"]
