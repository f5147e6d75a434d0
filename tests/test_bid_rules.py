"""Bid parsing, validity, conversion and tie rules on made-up lines."""

import pytest
from pyspark.sql import functions as F

from feedworks.plans import bids as B

from .builders import bid, bid_lines, motels, rates

MOTEL = "0000007,Sea View,PT,http://motels.example/7,quiet, near the beach"


def _best(spark, lines, rate_rows=(), ties="first"):
    return B.best_bids(B.parsed_bids(bid_lines(spark, *lines)), motels(spark, MOTEL),
                       rates(spark, *rate_rows) if rate_rows else
                       rates(spark, ("00-01-01-2000", "Euro", "GBP", 1.0)), ties=ties)


def test_fields_go_by_position_however_many_a_line_has(spark):
    full = ",".join(f"v{i}" for i in range(20))
    rows = B.parsed_bids(bid_lines(spark, full, "only", "", "m,,,,,")).collect()
    assert [r.n_fields for r in rows] == [20, 1, 1, 6]
    assert (rows[0].hu, rows[0].us, rows[0].ca) == ("v2", "v5", "v8")
    assert (rows[1].motel_id, rows[1].hu) == ("only", None)
    assert (rows[3].bid_date, rows[3].us, rows[3].mx) == ("", "", None)


def test_error_routing_is_case_sensitive_and_null_safe(spark):
    lines = ["0000007,01-01-01-2016", "0000007,01-01-01-2016,ERRORX",
             "0000007,01-01-01-2016,ERROR_X", "0000007,01-01-01-2016,error_x"]
    counts = B.bid_error_counts(B.parsed_bids(bid_lines(spark, *lines))).collect()
    assert [(r.bid_date, r.error, r.n) for r in counts] == [("01-01-01-2016", "ERROR_X", 1)]


def test_error_counts_cover_repeats_and_empty_dates(spark):
    hot = ["0000001,07-04-05-2016,ERROR_TIMEOUT"] * 3
    lines = [*hot, "0000002,07-04-05-2016,ERROR_TIMEOUT", "0000002,,ERROR_TIMEOUT", "0000003,,ERROR_TIMEOUT",
             "0000003,7-4-5-2016,ERROR_TIMEOUT", bid("0000001", "07-04-05-2016", us="2.5")]
    counts = B.bid_error_counts(B.parsed_bids(bid_lines(spark, *lines))).collect()
    assert {(r.bid_date, r.error): r.n for r in counts} == {
        ("07-04-05-2016", "ERROR_TIMEOUT"): 4, ("", "ERROR_TIMEOUT"): 2, ("7-4-5-2016", "ERROR_TIMEOUT"): 1}


def test_only_finite_prices_count(spark):
    rows = []
    for price in ["", "n/a", "NaN", "Infinity", "-", "null", "1.2.3", " 1.5 "]:
        rows.append(bid("0000007", "10-01-02-2016", us=price))
    got = B.bids_in_eur(B.parsed_bids(bid_lines(spark, *rows)),
                        rates(spark, ("10-01-02-2016", "Euro", "EUR", 1.0))).collect()
    assert [(r.losa, r.price) for r in got] == [("US", 1.5)]


def test_line_cut_after_us_price_gives_one_row(spark):
    got = B.bids_in_eur(B.parsed_bids(bid_lines(spark, "0000007,10-01-02-2016,1,2,3,1.25")),
                        rates(spark, ("10-01-02-2016", "Euro", "EUR", 1.0))).collect()
    assert [(r.losa, r.price) for r in got] == [("US", 1.25)]


@pytest.mark.parametrize("text,valid", [
    ("02-13-03-2016", True), ("3-1-2-2016", True), ("24-01-02-2016", False),
    ("03-31-04-2016", False), ("", False), ("03-29-02-2015", False), ("03-29-02-2016", True)])
def test_hour_validity(spark, text, valid):
    got = B.good_bids(B.parsed_bids(bid_lines(spark, bid("1", text, us="1.0")))).collect()
    assert (got[0].hour is not None, got[0].US) == ((True, 1.0) if valid else (False, None))


def test_hour_prints_without_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = B.bids_in_eur(B.parsed_bids(bid_lines(spark, bid("1", "02-13-03-2016", us="1"))),
                            rates(spark, ("x", "Euro", "EUR", 1.0))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].bid_date == "2016-03-13 02:00"


@pytest.mark.parametrize("price,rate,expected", [("1.06", 0.825, 0.874), ("1.30", 0.815, 1.059)])
def test_rounding_half_up_on_printed_product(spark, price, rate, expected):
    got = B.bids_in_eur(B.parsed_bids(bid_lines(spark, bid("1", "12-01-02-2016", us=price))),
                        rates(spark, ("12-01-02-2016", "Euro", "EUR", rate))).collect()
    assert got[0].price == expected


def test_exact_rate_versus_rate_in_force(spark):
    line = bid("1", "12-01-02-2016", us="1.00")
    r = rates(spark, ("11-01-02-2016", "Euro", "EUR", 0.803))
    parsed = B.parsed_bids(bid_lines(spark, line))
    assert B.bids_in_eur(parsed, r, "exact").collect()[0].price == 0.87
    assert B.bids_in_eur(parsed, r, "asof").collect()[0].price == 0.803


def test_rate_rules_case_spaces_nulls_and_duplicates(spark):
    r = rates(spark, ("12-01-02-2016", "Euro", "eur", 0.5), ("12-01-02-2016", "Euro", "EUR", 0.6),
              ("13-01-02-2016", "Euro", " EUR ", 0.5), ("14-01-02-2016", "Euro", "EUR", None),
              ("15-01-02-2016", "Pound", "GBP", 0.7))
    got = sorted(tuple(x) for x in B.exchange_rates_eur(r).collect())
    assert got == [("12-01-02-2016", 0.6)]


def test_asof_uses_equal_hour_and_default_before_first_rate(spark):
    lines = [bid("1", "10-01-02-2016", us="1"), bid("1", "11-01-02-2016", us="1"),
             bid("1", "15-01-02-2016", us="1")]
    r = rates(spark, ("11-01-02-2016", "Euro", "EUR", 0.8), ("11-01-02-2016", "Euro", "EUR", 0.9),
              ("14-01-02-2016", "Euro", "EUR", 0.7))
    got = B.bids_in_eur(B.parsed_bids(bid_lines(spark, *lines)), r, "asof").collect()
    assert sorted((g.bid_date, g.price) for g in got) == [
        ("2016-02-01 10:00", 0.87), ("2016-02-01 11:00", 0.9), ("2016-02-01 15:00", 0.7)]


def test_ties_prefer_us_then_ca_then_mx(spark):
    three = _best(spark, [bid("0000007", "10-01-02-2016", us="1", mx="1", ca="1")])
    assert [(r.losa, r.price) for r in three.collect()] == [("US", 0.87)]
    two = _best(spark, [bid("0000007", "10-01-02-2016", us="0.5", mx="1", ca="1")])
    assert [r.losa for r in two.collect()] == ["CA"]
    all3 = _best(spark, [bid("0000007", "10-01-02-2016", us="1", mx="1", ca="1")], ties="all")
    assert sorted(r.losa for r in all3.collect()) == ["CA", "MX", "US"]
    all2 = _best(spark, [bid("0000007", "10-01-02-2016", us="0.5", mx="1", ca="1")], ties="all")
    assert sorted(r.losa for r in all2.collect()) == ["CA", "MX"]


def test_best_across_lines_repeats_change_nothing_and_names_double(spark):
    lines = [bid("0000007", "10-01-02-2016", us="1"), bid("0000007", "10-01-02-2016", mx="2"),
             bid("0000007", "10-01-02-2016", mx="2"), bid("0000009", "10-01-02-2016", us="3")]
    m = motels(spark, MOTEL, "0000007,Sea View Annex,PT,u,c", MOTEL)
    got = B.best_bids(B.parsed_bids(bid_lines(spark, *lines)), m,
                      rates(spark, ("x", "Euro", "EUR", 1.0))).collect()
    assert sorted((r.motel_name, r.losa, r.price) for r in got) == [
        ("Sea View", "MX", 1.74), ("Sea View Annex", "MX", 1.74)]


def test_motel_comments_keep_commas(spark):
    got = B.motel_names(motels(spark, MOTEL, MOTEL, "0000008,Only Name")).collect()
    by_id = {r.motel_id: r for r in got}
    assert len(got) == 2
    assert by_id["0000007"].comment == "quiet, near the beach"
    assert by_id["0000008"].country is None and by_id["0000008"].comment is None


def test_quarantine_reasons(spark):
    lines = [bid("1", "24-01-02-2016", us="1"), bid("1", "10-01-02-2016", us="n/a", mx=" ", ca="x")]
    got = B.bid_quarantine(B.parsed_bids(bid_lines(spark, *lines))).collect()
    assert sorted((r.reason, r.losa, r.value) for r in got) == [
        ("invalid_date", None, "24-01-02-2016"), ("invalid_price", "CA", "x"),
        ("invalid_price", "US", "n/a")]


def test_unknown_motels_compare_exact_text(spark):
    lines = [bid("12", "10-01-02-2016", us="1"), bid("0000007", "10-01-02-2016", us="1")]
    got = B.bids_unknown_motel(B.parsed_bids(bid_lines(spark, *lines)),
                               rates(spark, ("x", "Euro", "EUR", 1.0)), motels(spark, MOTEL))
    assert [tuple(r) for r in got.collect()] == [("12", 1)]


def test_markets_long_keeps_raw_text_and_missing_fields(spark):
    got = B.bid_markets_long(B.parsed_bids(bid_lines(spark, "1,d,2,3,4,,x"))).collect()
    assert sorted((r.losa, r.price_text) for r in got) == [("CA", None), ("MX", "x"), ("US", "")]


def test_decimal_text_is_shortest_with_a_fraction_digit(spark):
    from feedworks.functions.numbers import decimal_text
    values = [2.0, 1.49, 0.874, 12345678.5, 0.001, -0.5, 0.0, 1.06 * 0.825]
    df = spark.createDataFrame([(round(v, 3),) for v in values], "p double")
    got = [r[0] for r in df.select(decimal_text(F.col("p"))).collect()]
    assert got == ["2.0", "1.49", "0.874", "12345678.5", "0.001", "-0.5", "0.0", "0.874"]
    assert all(float(t) == round(v, 3) for t, v in zip(got, values))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_rate_in_force_ignores_the_session_zone(spark, zone):
    lines = [bid("1", date, us="1") for date in ("00-01-03-2016", "23-05-03-2016", "02-10-03-2016", "05-01-01-2300")]
    series = rates(spark, ("00-01-01-0001", "Euro", "EUR", 0.1), ("01-01-03-2016", "Euro", "EUR", 0.2),
                   ("02-10-03-2016", "Euro", "EUR", 0.5))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = B.bids_in_eur(B.parsed_bids(bid_lines(spark, *lines)), series, "asof").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.price for r in sorted(got, key=lambda r: r.bid_date)] == [0.1, 0.2, 0.5, 0.5]


def test_late_lines_of_a_file_without_a_date(spark):
    parsed = B.parsed_bids(bid_lines(spark, bid("1", "01-01-01-2016", us="1"), file_name="bids-99999999.txt"))
    assert B.late_bid_lines(parsed).collect() == []
