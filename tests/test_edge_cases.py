"""The main reports on hand-built rows covering NULLs, empties, ties and repeated keys."""

# Searches built here are made up for the test.

from collections import Counter

import pytest

from faregrid.functions.breakfast import register_sql_function
from faregrid.operators import activity, breakfast, flatten, pricing
from faregrid.operators.quality import clean_searches, with_search_day
from fixtures import edge_staging


@pytest.fixture(scope="module")
def stored(spark):
    return with_search_day(clean_searches(edge_staging(spark))).cache()


def test_counts(spark, stored):
    assert edge_staging(spark).count() == 10
    assert stored.count() == 8
    assert flatten.explode_hotels(stored).count() == 10
    assert flatten.explode_advertisers(stored).count() == 13
    assert flatten.flatten_offers(stored).count() == 13


def test_days(stored):
    days = sorted(tuple(r) for r in stored.groupBy("date_of_search").count().collect())
    assert days == [("2023-12-31", 1), ("2024-01-01", 3), ("2024-01-02", 4)]


def test_cheapest_price(stored):
    got = Counter(tuple(r) for r in pricing.cheapest_price(flatten.offers(stored)).collect())
    assert got == Counter(
        [("A", 10, 6000), ("A", 20, 4000), ("A", 40, 4200), ("A", 50, 3900),
         ("B", 10, 6500), ("B", 20, 4500), ("B", 30, 7000), ("B", 40, None)]
    )


def test_cheapest_price_with_ties(stored):
    got = Counter(tuple(r) for r in pricing.cheapest_price_with_ties(flatten.offers(stored)).collect())
    assert got == Counter(
        [("A", 10, 6000), ("A", 20, 4000), ("A", 20, 4000), ("A", 40, None), ("A", 50, 3900),
         ("B", 10, 6500), ("B", 20, 4500), ("B", 30, 7000), ("B", 40, None)]
    )


def test_rank_offers_gaps_and_nulls(stored):
    ranked = pricing.rank_offers(flatten.flatten_offers(stored))
    got = Counter(
        (r.advertiser, r.hotelid, r.eurocents, r["rank"])
        for r in ranked.collect()
        if (r.advertiser, r.hotelid) in {("A", 20), ("A", 40), ("A", 50)}
    )
    assert got == Counter(
        [("A", 20, 4000, 1), ("A", 20, 4000, 1), ("A", 20, 5000, 3),
         ("A", 40, None, 1), ("A", 40, 4200, 2), ("A", 50, 3900, 1), ("A", 50, 4100, 2)]
    )


def _lists(df):
    return Counter((r.userid, None if r.cheapest_prices is None else tuple(r.cheapest_prices))
                   for r in df.collect())


def test_breakfast_prices_grouped(stored):
    assert _lists(breakfast.breakfast_prices_grouped(stored)) == Counter(
        [("u1", (6000, 4500)), ("u3", (6500, 7000)), ("u6", (4100,)), ("", ())]
    )


def test_breakfast_prices_rowlocal(stored):
    assert _lists(breakfast.breakfast_prices_rowlocal(stored)) == Counter(
        [("u1", (6000, 4500)), ("u3", (7000, 7000)), ("u3", (6500,)), ("u6", (4100,))]
    )


def test_breakfast_prices_column(stored):
    assert _lists(breakfast.breakfast_prices_column(stored)) == Counter(
        [("u1", (6000, 4500)), ("u2", None), ("u3", (7000, 7000)), ("u3", (6500,)),
         ("u4", None), ("u5", None), ("u6", (4100,)), ("", None)]
    )


def test_sql_function_matches_and_reregisters(spark, stored):
    stored.createOrReplaceTempView("edge_searches")
    register_sql_function(spark)
    register_sql_function(spark)
    got = spark.sql(
        "SELECT userid, cheapest_prices_per_hotel_breakfast(hotelresults) AS cheapest_prices "
        "FROM edge_searches"
    )
    assert _lists(got) == _lists(breakfast.breakfast_prices_column(stored))


def test_sql_function_rejects_non_map(spark):
    register_sql_function(spark)
    with pytest.raises(Exception, match="(?i)cast|type"):
        spark.sql("SELECT cheapest_prices_per_hotel_breakfast('not a map')").collect()


def test_column_form_rejects_wrong_shape(spark):
    wrong = spark.createDataFrame([("u", 1, "x")], "userid string, unix_time bigint, hotelresults string")
    with pytest.raises(TypeError):
        breakfast.breakfast_prices_column(wrong)
    with pytest.raises(TypeError):
        breakfast.breakfast_prices_rowlocal(wrong)


def test_sessions_split_at_gap(spark):
    rows = [("a", 0), ("a", 1800), ("a", 3601), ("a", 3601), ("b", 10), ("", 5)]
    df = spark.createDataFrame(rows, "userid string, unix_time bigint")
    got = Counter(tuple(r) for r in activity.user_search_sessions(df).collect())
    assert got == Counter([("a", 0, 1800, 2), ("a", 3601, 3601, 2), ("b", 10, 10, 1), ("", 5, 5, 1)])


def test_top_by_count_keeps_ties(spark):
    counts = spark.createDataFrame(
        [("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)], "k string, n bigint"
    )
    got = sorted(tuple(r) for r in activity.top_by_count(counts, "k", "n", 2).collect())
    assert got == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2)]
    got3 = sorted(tuple(r) for r in activity.top_by_count(counts, "k", "n", 3).collect())
    assert got3 == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2)]
    got4 = sorted(tuple(r) for r in activity.top_by_count(counts, "k", "n", 4).collect())
    assert got4 == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2), ("d", 3, 4)]


def test_tie_expansion_splits_large_counts(spark, monkeypatch):
    monkeypatch.setattr(pricing, "EXPANSION_CHUNK", 3)
    counted = spark.createDataFrame([("A", 1, 10, 7), ("B", 2, None, 1)],
                                    "advertiser string, hotelid int, cheapest_price int, n bigint")
    got = Counter(tuple(r) for r in pricing.expand_counts(
        counted, "n", ["advertiser", "hotelid", "cheapest_price"]).collect())
    assert got == Counter({("A", 1, 10): 7, ("B", 2, None): 1})
