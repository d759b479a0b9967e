"""Changed breakfast prices and price drops, against plain Python over the same rows."""

from collections import Counter, defaultdict

from faregrid.operators import changes
from faregrid.plans import reports
from fixtures import edge_staging, to_nested


def _hotel_prices(row, breakfast_only):
    """Lowest price per hotel of one search."""
    found = {}
    for hotel, value in (row["hotelresults"] or {}).items():
        deals = [d for ds in ((value and value["advertisers"]) or {}).values() for d in ds or [] if d]
        prices = [d["eurocents"] for d in deals if d["eurocents"] is not None and (d["breakfast"] or not breakfast_only)]
        if prices:
            found[hotel] = min(prices)
    return found


def _changes(rows):
    by_key = defaultdict(list)
    for row in rows:
        by_key[row["userid"], row["unix_time"]].append(_hotel_prices(row, True))
    for key, lists in by_key.items():
        for hotel in set().union(*lists):
            prices = {prices.get(hotel) for prices in lists}
            if len(prices) > 1:
                yield *key, hotel, tuple(sorted(prices - {None})), None in prices


def _drops(rows):
    seen = defaultdict(dict)
    for row in rows:
        for hotel, price in _hotel_prices(row, False).items():
            times = seen[row["userid"], hotel]
            times[row["unix_time"]] = min(price, times.get(row["unix_time"], price))
    for (user, hotel), times in seen.items():
        before, last = ([None, None] + sorted(times))[-2:]
        if before is not None and times[last] < times[before]:
            yield user, hotel, last, times[last], before, times[before]


def _tuples(frame):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in frame.collect())


def test_reports_equal_plain_versions(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        rows = reports.searches(spark, tables).collect()
        assert _tuples(reports.breakfast_list_changes(spark, tables)) == Counter(_changes(rows))
        assert _tuples(reports.price_drop_alerts(spark, tables)) == Counter(_drops(rows))


def test_changes_of_made_up_searches(spark):
    searches = edge_staging(spark).where("userid = 'u3'")
    assert _tuples(changes.breakfast_list_changes(searches)) == Counter(
        [("u3", 1704067300, 10, (6500, 7000), False), ("u3", 1704067300, 30, (7000,), True)]
    )
    assert changes.breakfast_list_changes(searches.where("size(hotelresults) > 1").union(
        searches.where("size(hotelresults) > 1"))).count() == 0


def test_drop_compares_the_last_two_times_with_a_price(spark):
    # Made up for the test: the third search lists the hotel without a price.
    prices = [(1, 900), (2, 500), (3, None), (4, 400)]
    rows = [("a", t, to_nested({7: {"A": [(p, None)]}})) for t, p in prices]
    searches = spark.createDataFrame(rows, edge_staging(spark).schema)
    assert _tuples(changes.price_drop_alerts(searches)) == Counter([("a", 7, 4, 400, 2, 500)])


def test_capped_listings_hold_rows_of_the_full_reports(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for listing, full, size in (
        (reports.cheapest_offers_first_500, reports.cheapest_price_with_ties, 500),
        (reports.breakfast_lists_first_100, reports.breakfast_prices_grouped, 100),
    ):
        some, every = _tuples(listing(spark, tables)), _tuples(full(spark, tables))
        assert some.total() == min(size, every.total())
        assert some <= every
