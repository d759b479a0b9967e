"""Corrections, publishing and renaming of stored searches, against plain versions over all given rows."""

from collections import Counter, defaultdict

import pytest

from compare import diff
from faregrid.functions.names import normal_name
from faregrid.operators import names
from faregrid.operators.flatten import flatten_offers, offers
from faregrid.operators.pricing import cheapest_price
from faregrid.plans import  publishing
from faregrid.sources.searches import read_searches

CUTOFF = 1750032000
DAYS = ["2025-06-06", "2025-06-07", "2025-06-20"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def files(folder):
    """Names and times of a stored table's files by day."""
    from pathlib import Path

    found = defaultdict(set)
    for path in Path(folder.removeprefix("file:")).glob("date_of_search=*/*.parquet"):
        found[path.parent.name.split("=")[1]].add((path.name, path.stat().st_mtime_ns))
    return found


def test_published_view_serves_other_sessions(spark, tables):
    rows = read_searches(spark, f"{tables}/search_results.parquet").collect()
    lists = defaultdict(list)
    for r in rows:
        prices = []
        for hotel in (r.hotelresults or {}).values():
            deals = [d for ds in ((hotel and hotel.advertisers) or {}).values() for d in ds or [] if d and d.breakfast]
            priced = [d.eurocents for d in deals if d.eurocents is not None]
            prices += [min(priced)] if priced else []
        if prices:
            lists[r.date_of_search].append(prices)
    expected = [
        (day, len(ls), sum(map(len, ls)), min(map(min, ls)), sum(map(sum, ls)) / sum(map(len, ls)))
        for day, ls in lists.items()
    ]
    for _ in range(2):
        assert diff(publishing.publish_breakfast_view(spark, tables).collect(), expected) == ""


def test_unified_names_equal_a_plain_rewriting(spark, tables, monkeypatch):
    searches = read_searches(spark, f"{tables}/search_results.parquet")
    rows = searches.collect()
    offered = Counter()
    for r in rows:
        for hotel in (r.hotelresults or {}).values():
            for name, deals in ((hotel and hotel.advertisers) or {}).items():
                offered[name] += len(deals or [])
    groups = defaultdict(list)
    for name in offered:
        groups[normal_name(name)].append(name)
    chosen = {n: min(group, key=lambda x: (-offered[x], x)) for group in groups.values() for n in group}
    assert any(old != new for old, new in chosen.items())

    def renamed(hotel):
        if hotel is None or hotel.advertisers is None:
            return hotel
        merged = {}
        for name in sorted(hotel.advertisers):
            deals, known = hotel.advertisers[name], merged.get(chosen[name])
            merged[chosen[name]] = deals if known is None else known + (deals or [])
        return (("advertisers", merged),)

    def plain(hotel):
        return hotel if hotel is None or hotel.advertisers is None else (("advertisers", hotel.advertisers),)

    def table(found, form):
        return [
            (r.userid, r.unix_time, r.date_of_search,
             None if r.hotelresults is None else {k: form(h) for k, h in r.hotelresults.items()})
            for r in found
        ]

    expected = table(rows, renamed)
    unified = names.unify_advertiser_names(searches)
    assert diff(table(unified.collect(), plain), expected) == ""
    assert flatten_offers(unified).count() == flatten_offers(searches).count()
    assert names.chosen_spellings(unified).count() == 0
    monkeypatch.setattr(names, "RENAMES_AT_ONCE", 3)
    assert diff(table(names.unify_advertiser_names(searches).collect(), plain), expected) == ""
