"""Approximate reports stay within their stated error of the exact answers."""

import math
from collections import Counter

import pytest

from feedworks.plans import flights as FL
from feedworks.plans import impressions as IM
from feedworks.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_distinct_visitors_within_five_percent(spark, request, scale):
    tables = request.getfixturevalue(scale)
    imp, cities = read_table(spark, tables, "impressions"), read_table(spark, tables, "cities")
    exact = {r.city: (r.visitors, r.impressions)
             for r in IM.distinct_visitors_per_city(imp, cities).collect()}
    approx = {r.city: (r.visitors_approx, r.impressions)
              for r in IM.distinct_visitors_per_city_approx(imp, cities).collect()}
    assert set(exact) == set(approx)
    for city, (v, n) in exact.items():
        a, m = approx[city]
        assert m == n
        assert a == v if v < 100 else abs(a - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_heavy_hitters_bounds(spark, request, scale):
    tables = request.getfixturevalue(scale)
    imp = read_table(spark, tables, "impressions")
    counts = Counter(r.visitor_id for r in imp.select("visitor_id").collect())
    total = sum(counts.values())
    got = {r.visitor_id: r.n_approx for r in IM.top_visitor_ids_approx(imp, 100).collect()}
    assert len(got) <= 100
    for vid, n in got.items():
        assert abs(n - counts[vid]) <= 0.001 * total
    ranked = sorted(counts.values(), reverse=True)
    nth = ranked[min(99, len(ranked) - 1)]
    for vid, c in counts.items():
        if c > nth + 0.002 * total:
            assert vid in got


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_delay_quantiles_rank_error(spark, request, scale):
    tables = request.getfixturevalue(scale)
    fl = read_table(spark, tables, "flights")
    delays = {}
    for r in fl.select("carrier", "arr_delay").collect():
        if r.arr_delay is not None:
            delays.setdefault(r.carrier, []).append(r.arr_delay)
    got = {r.carrier: r for r in FL.delay_quantiles_approx(fl).collect()}
    assert set(got) == set(delays)
    for carrier, values in delays.items():
        values.sort()
        n = len(values)
        row = got[carrier]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
