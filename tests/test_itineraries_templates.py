"""Flights as itineraries, log patterns and device types agree with their SQL on the sample tables."""

import pytest

from feedworks.functions.user_agents import register_user_agent_function
from feedworks.plans import bids, impressions, messages, price_jumps

from .builders import bid, bid_lines, rates


def test_agents_of_any_table_are_labelled_in_sql(spark):
    rows = [(1, "x Chrome/1 Android"), (2, None), (3, ""), (4, " "), (5, "curl")]
    spark.createDataFrame(rows, "id int, client string").createOrReplaceTempView("calls")
    register_user_agent_function(spark, "agent_labels")
    got = spark.sql("SELECT c.id, l.* FROM calls c, LATERAL agent_labels(c.client) l ORDER BY id").collect()
    assert [tuple(r) for r in got] == [(1, "CHROME", "ANDROID", "MOBILE"), (5, "UNKNOWN", "UNKNOWN", "UNKNOWN")]


def test_huge_prices_do_not_fail_the_reports(spark):
    hours = [bid("0000007", f"{h:02}-01-01-2016", us=price) for h, price in enumerate(["1e17", "1", "1", "3e30", "1e300"])]
    parsed = bids.parsed_bids(bid_lines(spark, *hours))
    euro = rates(spark, *[(f"{h:02}-01-01-2016", "Euro", "EUR", 1.0) for h in range(5)])
    stats = bids.market_price_stats(parsed, euro).collect()[0]
    assert (stats.n, stats.avg_price) == (5, 2e299)
    jumps = price_jumps.bid_price_jumps(parsed, euro).collect()
    assert [(r.bid_date[11:], r.price) for r in sorted(jumps, key=lambda r: r.price)] == [("03:00", 3e30), ("04:00", 1e300)]


def test_keys_with_a_line_feed_do_not_decode_and_the_smallest_key_does(spark):
    rows = [("t", 0, 0, "12\n", "1", None), ("t", 0, 1, str(-2**63), "2", None), ("t", 0, 2, "0", "3", None)]
    df = spark.createDataFrame(rows, "topic string, shard int, position long, key string, value string, sent_at timestamp_ntz")
    assert [r.key for r in messages.decoded_messages(df).orderBy("position").collect()] == [-2**63, 0]
    assert [tuple(r) for r in messages.running_total(df, every=3).collect()] == [("t", 0, 5)]
