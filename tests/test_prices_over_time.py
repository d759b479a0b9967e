"""Earlier prices, price forecasts and weekly users, against plain versions over all given rows."""

import datetime as dt
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pytest

from compare import diff
from faregrid.operators import forecast
from faregrid.plans import reports
from faregrid.sources.searches import read_searches


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def listed(spark, tables):
    """(row, hotel id, lowest price or None) for every hotel entry."""
    for r in read_searches(spark, f"{tables}/search_results.parquet").collect():
        for hotelid, hotel in (r.hotelresults or {}).items():
            deals = [d for ds in ((hotel and hotel.advertisers) or {}).values() for d in ds or []]
            yield r, hotelid, min((d.eurocents for d in deals if d and d.eurocents is not None), default=None)


def test_last_price_before_search_equals_a_plain_search(spark, tables):
    entries, seen = list(listed(spark, tables)), defaultdict(dict)
    for r, hotelid, price in entries:
        if price is not None:
            seen[hotelid][r.unix_time] = min(price, seen[hotelid].get(r.unix_time, price))
    times = {hotelid: sorted(prices) for hotelid, prices in seen.items()}
    expected = []
    for r, hotelid, price in entries:
        before = bisect_left(times.get(hotelid, []), r.unix_time)
        at = times[hotelid][before - 1] if before else None
        expected.append((r.userid, r.unix_time, hotelid, price, at, seen[hotelid].get(at)))
    assert diff(reports.last_price_before_search(spark, tables).collect(), expected) == ""


def test_forecasts_keep_to_the_past_and_beat_the_mean(spark, tables):
    prices = defaultdict(lambda: defaultdict(list))
    for r, hotelid, price in listed(spark, tables):
        if price is not None:
            prices[hotelid][r.date_of_search].append(price)
    days = read_searches(spark, f"{tables}/search_results.parquet").select("date_of_search").distinct().collect()
    last = dt.date.fromisoformat(max(r[0] for r in days))
    first = str(last - dt.timedelta(6))
    mean = {
        h: {d: float(np.mean(p)) for d, p in by_day.items()} for h, by_day in prices.items() if min(by_day) < first
    }
    got = reports.hotel_price_forecast(spark, tables).collect()
    expected = {(h, str(last + dt.timedelta(d - 6))) for h in mean for d in range(14)}
    assert len(got) == len(expected) and {(r.hotelid, r.date_of_search) for r in got} == expected
    ours, plain = [], []
    for r in got:
        actual = mean[r.hotelid].get(r.date_of_search)
        assert r.actual == (None if actual is None else pytest.approx(actual)) and r.forecast is not None
        if actual is not None:
            known = np.mean([p for d, p in mean[r.hotelid].items() if d < first])
            ours.append(abs(r.forecast - actual))
            plain.append(abs(known - actual))
    assert np.mean(ours) <= 1.05 * np.mean(plain)


def test_forecasts_follow_levels_and_weekdays():
    days = np.arange(20_000, 20_056)
    risen = np.where(days < 20_030, 100.0, 300.0)
    assert forecast.forecast(days, risen, np.array([20_056]))[0] > 280
    weekend = np.where(days % 7 < 2, 200.0, 100.0)
    ahead = np.arange(20_056, 20_063)
    assert np.abs(forecast.forecast(days, weekend, ahead) - np.where(ahead % 7 < 2, 200.0, 100.0)).max() < 40


def test_weekly_users_are_within_five_percent(spark, tables):
    users = defaultdict(set)
    for r in read_searches(spark, f"{tables}/search_results.parquet").collect():
        users[dt.date.fromisoformat(r.date_of_search)].add(r.userid)
    day, expected = min(users), {}
    while day <= max(users):
        expected[str(day)] = len(set().union(*(users.get(day - dt.timedelta(d), set()) for d in range(7))))
        day += dt.timedelta(1)
    got = {r.last_day: r.users_estimate for r in reports.weekly_users_from_sketches(spark, tables).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in expected.items())
