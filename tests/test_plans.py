"""Plan shape: batch jobs stay in the JVM, never pair rows, and read only needed columns;
results do not depend on how the input is partitioned."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from feedworks.plans import bids, flights, impressions, logs, messages, weather
from feedworks.sources.tables import read_table

from .support import bag

BATCH_JOBS = [
    bids.best_bids_job, bids.bid_error_counts_job, bids.exchange_rates_eur_job,
    bids.bids_in_eur_job, bids.bids_in_eur_asof_job, bids.parsed_bids_job, bids.motel_names_job,
    bids.bid_markets_long_job, bids.bids_unknown_motel_job, bids.best_market_share_job,
    bids.rate_coverage_job, bids.market_price_stats_job, bids.bid_rate_diff_job,
    bids.late_bid_lines_job,
    flights.flights_per_carrier_job, flights.flights_per_carrier_name_job,
    flights.city_flights_in_month_job, flights.busiest_airports_job, flights.airport_traffic_job,
    flights.top_carrier_job, flights.carrier_cancellations_job, flights.cancellations_by_code_job,
    flights.monthly_carrier_traffic_job, flights.top_routes_job, flights.carrier_delay_causes_job,
    flights.arrival_delay_by_airport_job, flights.delay_quantiles_approx_job,
    flights.flights_unknown_airports_job, flights.carrier_origin_cities_job,
    flights.carrier_on_time_rate_job,
    impressions.impression_user_agents_job, impressions.top_browser_per_city_job,
    impressions.user_agent_catalog_job, impressions.unknown_user_agents_job,
    impressions.impressions_unknown_city_job, impressions.distinct_visitors_per_city_job,
    impressions.distinct_visitors_per_city_approx_job, impressions.top_visitor_ids_approx_job,
    impressions.advertiser_daily_spend_job, impressions.advertiser_click_rate_job,
    impressions.late_impressions_job, impressions.duplicate_impressions_job,
    messages.running_total_job, messages.publish_messages_job,
    logs.longest_word_job, logs.top_words_job, logs.access_log_status_counts_job,
    weather.weather_export_rejects_job, weather.weather_monthly_summary_job,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm_and_never_pair_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_bid_scan_reads_only_the_line(spark, sf001):
    plan = _plan(bids.best_bids_job(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_flight_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(flights.city_flights_in_month_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,6)" in plan
    assert "ReadSchema: struct<month:int,flight_num:string,origin:string,dest:string>" in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_best_bids_do_not_depend_on_partitioning(spark, sf001, parts):
    lines = read_table(spark, sf001, "bid_lines")
    motels = read_table(spark, sf001, "motel_lines")
    rates = read_table(spark, sf001, "exchange_rates")
    base = bag(tuple(r) for r in bids.best_bids(bids.parsed_bids(lines), motels, rates).collect())
    shuffled = lines.repartition(parts, F.rand(seed=parts))
    again = bag(tuple(r) for r in bids.best_bids(bids.parsed_bids(shuffled), motels.repartition(parts),
                                                 rates.repartition(parts)).collect())
    assert again == base


@pytest.mark.parametrize("parts", [1, 5])
def test_running_totals_do_not_depend_on_partitioning(spark, sf001, parts):
    msgs = read_table(spark, sf001, "messages")
    base = bag(tuple(r) for r in messages.running_total(msgs).collect())
    again = bag(tuple(r) for r in messages.running_total(
        msgs.repartition(parts, F.rand(seed=parts))).collect())
    assert again == base


@pytest.mark.parametrize("job", [bids.best_bids_job, impressions.top_browser_per_city_job,
                                 flights.top_routes_job, logs.top_words_job,
                                 impressions.distinct_visitors_per_city_job],
                         ids=lambda j: j.__name__)
def test_aggregations_combine_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "partial_" in plan
    assert "SortAggregate" not in plan


def test_hot_motel_with_a_third_of_the_lines(spark):
    from .builders import bid, bid_lines, motels, rates

    hot = [bid("0000001", f"{h:02d}-01-02-2016", us=f"{1 + (i % 7) / 10:.1f}")
           for i in range(300) for h in (i % 24,)]
    cold = [bid(f"{m:07d}", "05-01-02-2016", ca="2.0") for m in range(2, 602)]
    lines = bid_lines(spark, *(hot + cold)).repartition(6)
    m = motels(spark, *[f"{i:07d},Motel {i}" for i in range(1, 602)])
    got = bids.best_bids(bids.parsed_bids(lines), m, rates(spark, ("x", "Euro", "EUR", 1.0)))
    rows = got.where(F.col("motel_id") == "0000001").collect()
    assert len(rows) == 24 and max(r.price for r in rows) == round(1.6 * 0.87, 3)
    assert got.count() == 24 + 600


@pytest.mark.parametrize("parts", [1, 7])
def test_price_means_do_not_depend_on_partitioning(spark, sf001, parts):
    lines = read_table(spark, sf001, "bid_lines")
    rates = read_table(spark, sf001, "exchange_rates")
    base = sorted(tuple(r) for r in bids.market_price_stats(bids.parsed_bids(lines), rates)
                  .collect())
    again = sorted(tuple(r) for r in bids.market_price_stats(
        bids.parsed_bids(lines.repartition(parts, F.rand(seed=parts))), rates).collect())
    assert again == base
