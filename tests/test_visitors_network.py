"""Visits, attribution, connections, airport weights, forecasts, price jumps, key gaps and parsed logs."""

import datetime
import math

import pytest

from feedworks.operators.gaps import missing_runs
from feedworks.plans import messages, network, visitors
from feedworks.plans.bids import bids_in_eur_job
from feedworks.plans.log_table import load_log_table, log_table_load_job
from feedworks.plans.price_jumps import bid_price_jumps_job
from feedworks.plans.sql import statement

from .support import assert_same_bag, duck, duck_rows, spark_rows

JOBS = {
    "visitor_sessions": visitors.visitor_sessions_job,
    "reach_frequency": visitors.reach_frequency_job,
    "conversion_attribution": visitors.conversion_attribution_job,
    "missed_connections": network.missed_connections_job,
    "missing_message_keys": messages.missing_message_keys_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert_same_bag(spark_rows(JOBS[name](spark, tables)), duck_rows(duck(tables), statement(name)))


def test_pause_of_exactly_thirty_minutes_keeps_a_visit(spark):
    rows = [("a", "v", "20240229233000000", 1), ("b", "v", "20240301000000000", 2), ("b", "v", "20240301000000000", 2),
            ("c", "v", "20240301003000001", 3), ("d", "v", "20230229000000000", 1), ("e", "null", "20240301000000000", 1)]
    df = spark.createDataFrame(rows, "bid_id string, visitor_id string, timestamp string, log_type int")
    assert sorted(map(tuple, visitors.visitor_sessions(df).collect())) == [
        ("v", "20240229233000000", "20240301000000000", 1, 1, 0), ("v", "20240301003000001", "20240301003000001", 0, 0, 1)]


def test_gaps_between_far_apart_keys(spark):
    last = 2**63 - 1
    df = spark.createDataFrame([("a", k) for k in (2, 2, 3, 70_000, 1 << 40, last, -5, None)] + [("b", 0), ("c", -1)],
                               "topic string, key long")
    assert sorted(map(tuple, missing_runs(df, "topic", "key").collect())) == [
        ("a", a, b, b - a + 1) for a, b in ((0, 1), (4, 69_999), (70_001, (1 << 40) - 1), ((1 << 40) + 1, last - 1))]


def test_airport_weights_solve_their_equation(spark, sf001):
    flights = [(r.origin, r.dest) for r in spark.read.parquet(f"{sf001}/flights.parquet").where("cancelled = 0").collect()]
    flights += [(flights[0][0], "no departures")]
    df = spark.createDataFrame([(*f, 0) for f in flights], "origin string, dest string, cancelled int")
    got = dict(map(tuple, network.airport_rank(df).collect()))
    leaving = {a: [d for o, d in flights if o == a] for a in got}
    ranks = dict.fromkeys(got, 1 / len(got))
    for _ in range(100):
        idle = sum(ranks[a] for a in got if not leaving[a])
        following = dict.fromkeys(got, (0.15 + 0.85 * idle) / len(got))
        for a, dests in leaving.items():
            for d in dests:
                following[d] += 0.85 * ranks[a] / len(dests)
        ranks = following
    assert all(math.isclose(got[a], ranks[a], rel_tol=1e-3) for a in got) and set(got) == {a for f in flights for a in f}
    assert network.airport_rank(df.limit(0)).count() == 0


def test_forecast_beats_the_mean_and_copes_with_unseen_values(spark, sf01):
    learned = spark.read.parquet(f"{sf01}/flights.parquet")
    rows = network.arrival_delay_forecast_job(spark, sf01).collect()
    mean = learned.where("month <= 9").agg({"arr_delay": "avg"}).first()[0]
    known = [r for r in rows if r.arr_delay is not None]
    assert len(rows) == learned.where("month > 9 and dep_delay is not null").count()
    assert all(math.isfinite(r.forecast) for r in rows)
    assert sum((r.forecast - r.arr_delay) ** 2 for r in known) <= 0.64 * sum((mean - r.arr_delay) ** 2 for r in known)


def test_price_jumps_match_all_pairs(spark, sf001):
    prices = {}
    for motel, date, market, price in map(tuple, bids_in_eur_job(spark, sf001).collect()):
        own = prices.setdefault((motel, market), {})
        own[date] = max(own.get(date, 0), round(price * 1000))
    expected = []
    for (motel, market), own in prices.items():
        times = {d: datetime.datetime.fromisoformat(d) for d in own}
        for date, price in own.items():
            past = [own[d] for d in own if datetime.timedelta(0) < times[date] - times[d] <= datetime.timedelta(hours=168)]
            if len(past) >= 3 and price * len(past) >= 2 * sum(past):
                expected.append((motel, market, date, price / 1000, sum(past) / len(past) / 1000, len(past)))
    assert expected
    assert_same_bag(spark_rows(bid_price_jumps_job(spark, sf001)), expected)


def test_log_lines_are_stored_by_day_or_set_aside(spark, tmp_path, sf001):
    # Made-up log lines.
    lines = ['10.0.0.1 - - [01/Mar/2017:00:10:00 +0130] "GET /a?b=c HTTP/1.1" 200 -\r',
             "2017-02-28 23:59:59,123 WARN [io.disk] Größe\tis  odd ", "2017-02-30 10:00:00,000 INFO [x] no such day",
             '10.0.0.1 - - [01/Mrz/2017:00:10:00 +0000] "GET / HTTP/1.1" 200 5', " \t\r", "free text"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    for _ in range(2):
        table = load_log_table(df, str(tmp_path / "table"), str(tmp_path / "rest"))
    stamp = datetime.datetime
    assert sorted(map(tuple, table.collect())) == [
        ("f", 0, "access", stamp(2017, 2, 28, 22, 40), "10.0.0.1", "GET", "/a?b=c", 200, None, None, None, None),
        ("f", 1, "application", stamp(2017, 2, 28, 23, 59, 59, 123000), None, None, None, None, None, "WARN", "io.disk",
         "Größe\tis  odd ")]
    rest = spark.read.parquet(str(tmp_path / "rest"))
    assert sorted(r.line for r in rest.collect()) == sorted([lines[2], lines[3], lines[5]])
    assert log_table_load_job(spark, sf001).count() > 0
