"""Flight and impression report rules on made-up rows."""


from feedworks.functions import user_agents as UA
from feedworks.plans import flights as FL
from feedworks.plans import impressions as IM

from .builders import airports, flights


def _airports(spark):
    return airports(spark, ("NYA", "One", "New York", "NY", "USA"),
                    ("NYB", "Two", "New York", "NY", "USA"),
                    ("BOS", "Three", "Boston", "MA", "USA"),
                    ("NYX", "Four", "New York ", "NY", "USA"))


def test_city_flights_count_within_city_once_and_drop_unknown_ends(spark):
    f = flights(spark, (2007, 6, "C1", "1", "NYA", "NYB", 0, 0, 0),
                (2007, 6, "C1", "2", "NYA", "BOS", 0, 0, 0),
                (2007, 6, "C1", "3", "NYA", "ZZZ", 0, 0, 0),
                (2007, 6, "C1", "4", "NYX", "BOS", 0, 0, 0),
                (2007, None, "C1", "5", "NYA", "BOS", 0, 0, 0),
                (2007, 6, "C1", None, "NYA", "BOS", 0, 0, 0))
    assert FL.city_flights_in_month(f, _airports(spark)).collect()[0].n == 2


def test_city_flights_zero_when_none(spark):
    f = flights(spark, (2007, 5, "C1", "1", "NYA", "NYB", 0, 0, 0))
    assert FL.city_flights_in_month(f, _airports(spark)).collect()[0].n == 0


def test_equal_departures_and_arrivals_count_once_unless_asked(spark):
    rows = [(2007, 7, "C1", str(i), "HUB", "BOS", 0, 0, 0) for i in range(3)]
    rows += [(2007, 7, "C1", str(i), "BOS", "HUB", 0, 0, 0) for i in range(3, 6)]
    rows += [(2007, 7, "C1", str(i), "NYA", "BOS", 0, 0, 0) for i in range(6, 8)]
    f = flights(spark, *rows)
    dedup = dict(FL.busiest_airports(f).collect())
    full = dict(FL.busiest_airports(f, distinct_union=False).collect())
    assert dedup["HUB"] == 3 and full["HUB"] == 6
    assert dedup["BOS"] == 3 + 5 and full["BOS"] == 8
    traffic = {r.airport: (r.departures, r.arrivals, r.total)
               for r in FL.airport_traffic(f).collect()}
    assert traffic == {"HUB": (3, 3, 6), "BOS": (3, 5, 8), "NYA": (2, 0, 2)}


def test_cancellations_carrier_from_city_side(spark):
    f = flights(spark, (2007, 1, "X", "1", "QQQ", "BOS", 1, 0, None),
                (2007, 1, "X", "2", "QQQ", "BOS", 1, 0, None),
                (2007, 1, "Y", "3", "NYA", "BOS", 1, 0, None),
                (2007, 1, "Z", "4", "NYA", "BOS", 1, 0, None),
                (2007, 1, "Z", "5", "BOS", "NYA", 1, 0, None),
                (2007, 1, "Z", "6", "BOS", "NYA", 0, 0, None))
    plain = sorted((r.carrier or "", r.n, tuple(r.cities or ()))
                   for r in FL.carrier_cancellations(f, _airports(spark)).collect())
    kept = sorted((r.carrier, r.n, tuple(r.cities or ()))
                  for r in FL.carrier_cancellations(f, _airports(spark), True).collect())
    assert plain == [("", 2, ()), ("Z", 2, ("Boston", "New York"))]
    assert kept == [("X", 2, ()), ("Z", 2, ("Boston", "New York"))]


def test_top_routes_break_ties_by_codes(spark):
    f = flights(spark, *[(2007, 1, "C", "1", o, d, 0, 0, 0)
                         for o, d in [("B", "A"), ("A", "B"), ("A", "C"), ("A", "C")]])
    got = [(r.origin, r.dest, r.n) for r in FL.top_routes(f, 2).collect()]
    assert got == [("A", "C", 2), ("A", "B", 1)]


def test_delay_quantiles_follow_rank_rule(spark):
    rows = [(2007, 1, "C", str(i), "A", "B", 0, 0, d) for i, d in enumerate(range(1, 101))]
    got = FL.delay_quantiles_approx(flights(spark, *rows)).collect()[0]
    assert (got.n, got.p50, got.p90) == (100, 50, 90)


def test_known_agent_and_agent_filter(spark):
    rows = [(1, "Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1)"), (1, None), (1, ""),
            (1, " "), (1, "  ")]
    df = spark.createDataFrame(rows, "city_id int, user_agent string")
    got = sorted(tuple(r) for r in IM.impression_user_agents(df).collect())
    assert got == [(1, "IE6", "WINDOWS_XP", "COMPUTER"), (1, "UNKNOWN", "UNKNOWN", "UNKNOWN")]


def test_agent_rule_order(spark):
    # Made-up agent strings that exercise the order of the rules.
    cases = {
        "Mozilla/5.0 (Windows NT 10.0) Chrome/70.0 Safari/537.36 Edge/18.1": ("EDGE", "WINDOWS_10", "COMPUTER"),
        "Mozilla/5.0 (Windows NT 6.1) Chrome/70.0 Safari/537.36 OPR/56.0": ("OPERA", "WINDOWS_7", "COMPUTER"),
        "Mozilla/5.0 (Windows NT 6.3; Trident/7.0; rv:11.0) like Gecko": ("IE11", "WINDOWS_81", "COMPUTER"),
        "Mozilla/5.0 (Linux; Android 9) Chrome/70.0 Mobile Safari/537.36": ("CHROME", "ANDROID", "MOBILE"),
        "Mozilla/5.0 (iPad; CPU OS 12_0 like Mac OS X) Version/12.0 Mobile/15E148 Safari/604.1": ("MOBILE_SAFARI", "IOS_TABLET", "TABLET"),
        "Mozilla/5.0 (iPhone; CPU iPhone OS 12_0 like Mac OS X) Mobile/15E148 Safari/604.1": ("MOBILE_SAFARI", "IOS", "MOBILE"),
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_14) Version/12.0 Safari/605.1.15": ("SAFARI", "MAC_OS_X", "COMPUTER"),
        "Mozilla/5.0 (X11; Linux x86_64; rv:60.0) Gecko/20100101 Firefox/60.0": ("FIREFOX", "LINUX", "COMPUTER"),
        "Mozilla/4.0 (compatible; MSIE 10.0; Windows NT 6.2)": ("IE10", "WINDOWS_8", "COMPUTER"),
        "curl/7.1": ("UNKNOWN", "UNKNOWN", "UNKNOWN"),
    }
    df = spark.createDataFrame([(a,) for a in cases], "user_agent string")
    got = {r.user_agent: (r.browser, r.os, r.device)
           for r in UA.with_user_agent(df).collect()}
    assert got == cases


def test_cities_sharing_a_name_merge_and_ties_survive(spark):
    imp = spark.createDataFrame(
        [(1, "v1", "x Firefox/1"), (2, "v2", "x Chrome/1"), (3, "v3", "x Chrome/1"),
         (None, "v4", "x Chrome/1")],
        "city_id int, visitor_id string, user_agent string")
    cities = spark.createDataFrame([(1, "Twin"), (2, "Twin"), (3, None)], "city_id int, city string")
    counts = IM.city_agent_counts(imp, cities)
    top = sorted(tuple(r) for r in IM.top_label_per_city(counts, "browser").collect())
    assert top == [("Twin", "CHROME"), ("Twin", "FIREFOX")]
    unknown = sorted((r.city_id, r.n) for r in IM.impressions_unknown_city(imp, cities).collect())
    assert unknown == [(None, 1)]


def test_top_visitors_ties_and_literal_null_id(spark):
    imp = spark.createDataFrame([(v,) for v in "b a b a c".split()] + [("null",)],
                                "visitor_id string")
    got = [tuple(r) for r in IM.top_visitor_ids(imp, 5).collect()]
    assert got == [("a", 2), ("b", 2), ("c", 1), ("null", 1)]


def test_ranked_ids_written_on_one_line(spark, tmp_path):
    imp = spark.createDataFrame([(v,) for v in "b a b a c".split()], "visitor_id string")
    IM.write_ranked_ids(IM.top_visitor_ids(imp, 5), str(tmp_path / "ids"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "ids").glob("part-*")))
    assert text == "a\tb\tc\t\n"


def test_advertiser_rates_and_spend(spark):
    imp = spark.createDataFrame(
        [("20140606010101000", 1, 7, "10"), ("20140606020101000", 1, 7, "x"),
         ("20140607010101000", 1, 7, "5"), ("20140606010101000", 2, 7, "0"),
         ("20140606010101000", 2, 8, "0")],
        "timestamp string, log_type int, advertiser_id int, paying_price string")
    spend = sorted(tuple(r) for r in IM.advertiser_daily_spend(imp).collect())
    assert spend == [(7, "2014-06-06", 2, 10), (7, "2014-06-07", 1, 5)]
    rate = {r.advertiser_id: (r.ctr, r.cvr) for r in IM.advertiser_click_rate(imp).collect()}
    assert rate == {7: (1 / 3, 0.0), 8: (None, 0.0)}
