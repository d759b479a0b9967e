"""Physical plan shapes: shuffles where expected, none where not, and no Python in hot paths."""

from faregrid.operators import breakfast, flatten, pricing
from faregrid.plans import reports


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_rowlocal_lists_have_no_exchange(spark, small_dir):
    plan = _plan(reports.breakfast_prices_rowlocal(spark, small_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_sql_function_query_has_no_exchange(spark, small_dir):
    plan = _plan(reports.breakfast_prices_sql(spark, small_dir))
    assert "Exchange" not in plan


def test_rowlocal_list_is_evaluated_once(spark, small_dir):
    df = reports.breakfast_prices_rowlocal(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("array_min") == 1


def test_cheapest_price_is_one_partial_aggregate_and_one_exchange(spark, small_dir):
    plan = _plan(reports.cheapest_price(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan
    assert "Python" not in plan


def test_cheapest_price_reads_only_the_result_column(spark, small_dir):
    df = reports.cheapest_price(spark, small_dir)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "userid" not in scan and "unix_time" not in scan


def test_day_range_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(reports.cheapest_price_for_days(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    pushed = scan.split("PushedFilters:")[1]
    assert "2025-06-06" in pushed and "2025-06-12" in pushed


def test_tied_offers_do_not_sort_offers_by_pair(spark, small_dir):
    plan = _plan(reports.cheapest_price_with_ties(spark, small_dir))
    assert "Window" not in plan
    assert "partial_count" in plan


def test_rank_window_runs_over_distinct_prices(spark, small_dir):
    searches = reports.searches(spark, small_dir)
    ranks = pricing.price_ranks(flatten.offers(searches))
    plan = _plan(ranks)
    window_input = plan.split("Window")[1]
    assert "partial_count" in window_input


def test_ranked_offers_are_shuffled_once_by_hotel(spark, small_dir):
    offers = flatten.flatten_offers(reports.searches(spark, small_dir))
    plan = _plan(pricing.rank_offers(offers))
    assert plan.count("Exchange hashpartitioning(hotelid") == plan.count("Exchange") == 1
    assert "Join" not in plan


def test_busy_hotels_are_ranked_by_counts(spark, monkeypatch):
    rows = [("A", 1, price) for price in (5, 5, None, 7, 6)] + [("B", 1, 4), ("A", 2, 9), ("A", 2, 9), ("A", 2, 10)]
    offers = spark.createDataFrame(rows, "advertiser string, hotelid int, eurocents int")
    monkeypatch.setattr(pricing, "BUSY_HOTEL", 3)
    ranked = pricing.rank_offers(offers)
    assert "partial_count" in _plan(ranked)
    assert sorted((r.hotelid, r.advertiser, r["rank"], r.eurocents or 0) for r in ranked.collect()) == [
        (1, "A", 1, 0), (1, "A", 2, 5), (1, "A", 2, 5), (1, "A", 4, 6), (1, "A", 5, 7), (1, "B", 1, 4),
        (2, "A", 1, 9), (2, "A", 1, 9), (2, "A", 3, 10),
    ]


def test_grouped_lists_pre_aggregate_before_shuffle(spark, small_dir):
    plan = _plan(breakfast.breakfast_prices_grouped(reports.searches(spark, small_dir)))
    assert "partial_min" in plan
