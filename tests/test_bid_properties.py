"""Property tests: random made-up bid feeds against a plain-Python model of the rules."""

import calendar
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedworks.plans import bids as B

from .builders import bid_lines, motels, rates

PRICES = st.one_of(st.sampled_from(["", "n/a", "NaN", "Infinity", "-", " 1.05", "1.2.3"]),
                   st.decimals(min_value="0.01", max_value="3", places=2).map(str),
                   st.decimals(min_value="0.001", max_value="3", places=3).map(str))
DATES = st.sampled_from(["10-01-02-2016", "11-01-02-2016", "3-1-2-2016", "24-01-02-2016",
                         "03-31-04-2016", "23-29-02-2016", ""])
MOTELS = st.sampled_from(["0000001", "0000002", "0000003", "3"])
THIRD = st.sampled_from(["1.00", "ERROR_A", "ERROR_B", "ERRORX", "error_a", ""])


def _line(motel, date, third, us, mx, ca):
    return ",".join([motel, date, third, "0", "0", us, mx, "0", ca])


LINES = st.lists(st.tuples(MOTELS, DATES, THIRD, PRICES, PRICES, PRICES).map(lambda t: _line(*t)),
                 min_size=1, max_size=12)
RATE_ROWS = {"10-01-02-2016": 0.825, "3-1-2-2016": 0.9}


def _hour(text):
    parts = text.split("-")
    if len(parts) != 4 or not all(p.isdigit() for p in parts):
        return None
    h, d, m, y = (int(p) for p in parts)
    if not (0 <= h <= 23 and 1 <= m <= 12 and 1 <= y <= 9999):
        return None
    if not 1 <= d <= calendar.monthrange(y, m)[1]:
        return None
    return f"{y:04d}-{m:02d}-{d:02d} {h:02d}:00"


def _price(text):
    t = text.strip()
    try:
        value = float(t)
    except ValueError:
        return None
    if t.lower() in ("nan", "infinity", "-infinity", "+infinity") or value != value:
        return None
    return value


def _model(lines):
    best = {}
    for line in lines:
        f = line.split(",")
        if f[2].startswith("ERROR_"):
            continue
        hour = _hour(f[1])
        if hour is None:
            continue
        rate = RATE_ROWS.get(f[1], 0.87)
        for market, pos, rank in (("US", 5, 0), ("CA", 8, 1), ("MX", 6, 2)):
            p = _price(f[pos])
            if p is None:
                continue
            eur = float(Decimal(repr(p * rate)).quantize(Decimal("0.001"), ROUND_HALF_UP))
            key = (f[0], hour)
            cand = (eur, -rank, market)
            if key not in best or cand > best[key]:
                best[key] = cand
    names = {"0000001": "One", "0000002": "Two"}
    return sorted((m, names[m], h, c[2], c[0]) for (m, h), c in best.items() if m in names)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_best_bids_match_the_model(spark, lines):
    parsed = B.parsed_bids(bid_lines(spark, *lines))
    r = rates(spark, *[(k, "Euro", "EUR", v) for k, v in RATE_ROWS.items()])
    m = motels(spark, "0000001,One,PT,u,c", "0000002,Two,PT,u,c")
    got = sorted(tuple(x) for x in B.best_bids(parsed, m, r).collect())
    assert got == _model(lines)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_good_and_error_lines_partition_the_feed(spark, lines):
    parsed = B.parsed_bids(bid_lines(spark, *lines))
    good, errors = B.split_errors(parsed)
    assert good.count() + errors.count() == len(lines)
    assert errors.count() == sum(1 for l in lines if l.split(",")[2].startswith("ERROR_"))
