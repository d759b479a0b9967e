"""Laws relating the reports, on generated searches."""

# Searches built here are made up for the test.

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faregrid.operators import breakfast, flatten, pricing
from faregrid.operators.quality import clean_searches, with_search_day
from faregrid.schema import RAW_SEARCH_SCHEMA
from fixtures import to_nested

PRICE = st.integers(1, 50_000)
DEALS = st.lists(st.tuples(PRICE, st.one_of(st.none(), st.booleans())), max_size=3)
ADVERTISERS = st.dictionaries(st.sampled_from(["A", "B", "C", "a", "B "]), DEALS, max_size=3)
HOTELS = st.dictionaries(st.integers(1, 30), ADVERTISERS, max_size=5)
SEARCH = st.tuples(st.sampled_from(["u1", "u2", "", "u3"]), st.integers(1_700_000_000, 1_700_000_050), HOTELS)

PROPERTY_SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    return with_search_day(clean_searches(spark.createDataFrame(
        [(u, t, to_nested(h)) for u, t, h in rows], RAW_SEARCH_SCHEMA)))


@PROPERTY_SETTINGS
@given(st.lists(SEARCH, max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_grouped_equals_rowlocal_with_unique_keys_and_prices(spark, rows):
    df = _frame(spark, rows)
    grouped = Counter((r.userid, r.unix_time, tuple(r.cheapest_prices))
                      for r in breakfast.breakfast_prices_grouped(df).collect())
    rowlocal = Counter((r.userid, r.unix_time, tuple(r.cheapest_prices))
                       for r in breakfast.breakfast_prices_rowlocal(df).collect())
    assert grouped == rowlocal


@PROPERTY_SETTINGS
@given(st.lists(SEARCH, max_size=40))
def test_distinct_first_rank_offers_equal_cheapest_prices(spark, rows):
    offers = flatten.offers(_frame(spark, rows))
    firsts = {tuple(r) for r in pricing.cheapest_price_with_ties(offers).collect()}
    cheapest = {tuple(r) for r in pricing.cheapest_price(offers).collect()}
    assert firsts == cheapest


@PROPERTY_SETTINGS
@given(st.lists(SEARCH, max_size=40))
def test_rank_one_rows_are_the_first_rank_offers(spark, rows):
    flat = flatten.flatten_offers(_frame(spark, rows))
    ranked = Counter((r.advertiser, r.hotelid, r.eurocents)
                     for r in pricing.rank_offers(flat).collect() if r["rank"] == 1)
    firsts = Counter(tuple(r) for r in pricing.cheapest_price_with_ties(flatten.offers(
        _frame(spark, rows))).collect())
    assert ranked == firsts
