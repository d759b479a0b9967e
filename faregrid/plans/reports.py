"""Jobs over the stored search table, one per report.

Every job takes the session and the folder holding the tables (``search_results.parquet`` and
friends) and returns a DataFrame; nothing is collected. Jobs only compose operators, so the same
operators can run on any DataFrame of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.breakfast import register_sql_function
from faregrid.operators import (
    activity,
    approx,
    breakfast,
    changes,
    competition,
    flatten,
    forecast,
    graph,
    learning,
    names,
    price_levels,
    pricing,
    quality,
)
from faregrid.plans.ingest import write_searches
from faregrid.schema import require_hotelresults
from faregrid.session import fresh_dir, written
from faregrid.sources import nested_text
from faregrid.sources.searches import read_searches, table_path

SEARCHES = "search_results"

# Days of the day-range report, inclusive, compared as yyyy-MM-dd strings.
REPORT_FIRST_DAY = "2025-06-06"
REPORT_LAST_DAY = "2025-06-12"

# Row caps of the two capped listings.
TIED_OFFERS_LISTING_ROWS = 500
BREAKFAST_LISTING_ROWS = 100

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search table of a folder of tables."""
    return read_searches(spark, table_path(tables_dir, SEARCHES))


# --- scans and expansion ----------------------------------------------------------------------


def scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows across all days, the day as a ``yyyy-MM-dd`` string."""
    return searches(spark, tables_dir)


def count_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows across all days (answered from Parquet row counts)."""
    stored = read_searches(spark, table_path(tables_dir, SEARCHES))
    return stored.agg(F.count(F.lit(1)).alias("clean_count"))


def explode_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hotel entry of every stored search."""
    return flatten.explode_hotels(searches(spark, tables_dir))


def explode_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per advertiser entry of every hotel of every stored search."""
    return flatten.explode_advertisers(searches(spark, tables_dir))


def flatten_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per deal of every stored search."""
    return flatten.flatten_offers(searches(spark, tables_dir))


def write_nested_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored table as delimited text by day, and read the written lines back."""
    out = fresh_dir(spark, "search-text")
    nested_text.write_nested_text(searches(spark, tables_dir), out)
    return nested_text.read_written_text(spark, out)


# --- cheapest prices --------------------------------------------------------------------------


def cheapest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest price per advertiser and hotel over all stored searches."""
    return pricing.cheapest_price(flatten.offers(searches(spark, tables_dir)))


def cheapest_price_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every first-rank offer per advertiser and hotel, ties and repeats each kept."""
    return pricing.cheapest_price_with_ties(flatten.offers(searches(spark, tables_dir)))


def cheapest_offers_first_500(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capped listing: any 500 rows of the first-rank offers."""
    return cheapest_price_with_ties(spark, tables_dir).limit(TIED_OFFERS_LISTING_ROWS)


def rank_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer with its price rank within advertiser and hotel."""
    return pricing.rank_offers(flatten.flatten_offers(searches(spark, tables_dir)))


def cheapest_price_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest price per search day, advertiser and hotel."""
    offers = flatten.flatten_offers(searches(spark, tables_dir), keep=["date_of_search"])
    return pricing.cheapest_price_per_day(offers)


def cheapest_price_for_days(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = REPORT_FIRST_DAY,
    last_day: str = REPORT_LAST_DAY,
) -> DataFrame:
    """Lowest price per advertiser and hotel over a range of days; other days are not read."""
    in_range = read_searches(
        spark, table_path(tables_dir, SEARCHES), first_day=first_day, last_day=last_day
    )
    return pricing.cheapest_price(flatten.offers(in_range))


def cheapest_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and day, the cheapest price and its change since the pair's previous day."""
    return pricing.cheapest_price_trend(cheapest_price_per_day(spark, tables_dir))


def cheapest_advertiser_per_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel, the advertisers offering its lowest price."""
    return pricing.cheapest_advertiser_per_hotel(flatten.offers(searches(spark, tables_dir)))


# --- breakfast --------------------------------------------------------------------------------


def breakfast_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened offers that include breakfast."""
    return breakfast.breakfast_offers(flatten.flatten_offers(searches(spark, tables_dir)))


def cheapest_breakfast_per_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest breakfast deal per search key and hotel."""
    return breakfast.cheapest_breakfast_per_hotel(searches(spark, tables_dir))


def breakfast_prices_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search key, its hotels' cheapest breakfast prices; rows sharing a key merge."""
    return breakfast.breakfast_prices_grouped(searches(spark, tables_dir))


def breakfast_lists_first_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capped listing: any 100 rows of the grouped breakfast price lists."""
    return breakfast_prices_grouped(spark, tables_dir).limit(BREAKFAST_LISTING_ROWS)


def breakfast_prices_rowlocal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored row, its breakfast price list, computed within the row."""
    return breakfast.breakfast_prices_rowlocal(searches(spark, tables_dir))


def breakfast_prices_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its breakfast price list, NULL when empty."""
    return breakfast.breakfast_prices_column(searches(spark, tables_dir))


# The row-local query in SQL. The inner query calls the function once per row (wrapped in a
# one-element array); the lateral view then yields the list only when it is not NULL, so the
# list is not evaluated a second time for the filter.
BREAKFAST_PRICES_SQL_QUERY = """
SELECT userid, unix_time, prices AS cheapest_prices
FROM (
  SELECT userid, unix_time,
         array(cheapest_prices_per_hotel_breakfast(hotelresults)) AS wrapped
  FROM search_results
) per_row
LATERAL VIEW explode(filter(wrapped, l -> l IS NOT NULL)) lists AS prices
"""


def breakfast_prices_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row-local breakfast lists through a SQL function registered for this session."""
    stored = searches(spark, tables_dir)
    require_hotelresults(stored)
    stored.createOrReplaceTempView("search_results")
    register_sql_function(spark)
    return spark.sql(BREAKFAST_PRICES_SQL_QUERY)


def breakfast_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser and hotel, cheapest breakfast deal minus cheapest deal without."""
    return breakfast.breakfast_premium(flatten.offers(searches(spark, tables_dir)))


def daily_breakfast_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, searches and those offering a priced breakfast deal."""
    return breakfast.daily_breakfast_availability(searches(spark, tables_dir))


# --- activity ---------------------------------------------------------------------------------


def searches_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, searches and distinct users."""
    return activity.searches_per_day(searches(spark, tables_dir))


def search_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many searches list each number of hotels."""
    return activity.search_size_distribution(searches(spark, tables_dir))


def duplicate_search_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search keys held by more than one stored row."""
    return activity.duplicate_search_keys(searches(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users with the most searches, ties at the cut kept."""
    return activity.most_active_users(searches(spark, tables_dir))


def top_hotels_by_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 hotels listed in the most searches, ties at the cut kept."""
    return activity.top_hotels_by_searches(searches(spark, tables_dir))


def breakfast_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels whose breakfast price differs between stored rows of one search key."""
    return changes.breakfast_list_changes(searches(spark, tables_dir))


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels that were cheaper when a user last saw them than the time before."""
    return changes.price_drop_alerts(searches(spark, tables_dir))


def last_price_before_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hotel that a search lists, the latest price that an earlier search showed."""
    return changes.last_price_before_search(searches(spark, tables_dir))


def hotel_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel's price for the week to come, and as a test for the last stored week."""
    return forecast.hotel_price_forecast(searches(spark, tables_dir))


def weekly_users_from_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of every seven days, from one stored sketch per day."""
    return approx.weekly_users(written(approx.user_sketches(searches(spark, tables_dir)), "user-sketches"))


def unify_advertiser_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the searches anew, by day, with one spelling per advertiser; returns that table."""
    table_dir = fresh_dir(spark, "unified-searches")
    write_searches(names.unify_advertiser_names(searches(spark, tables_dir)), table_dir)
    return read_searches(spark, table_dir)


def user_search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's searches split into sessions at gaps over 30 minutes."""
    return activity.user_search_sessions(searches(spark, tables_dir))


# --- competition and quality ------------------------------------------------------------------


def advertiser_win_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser, how often its bid was a hotel's lowest within a search."""
    return competition.advertiser_win_share(searches(spark, tables_dir))


def price_spread_per_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel, spread between competing advertisers' bids within a search."""
    return competition.price_spread_per_hotel(searches(spark, tables_dir))


def hotel_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel, offer counts and price statistics."""
    return competition.hotel_price_stats(flatten.offers(searches(spark, tables_dir)))


def offers_per_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser, deals, hotels, searches and breakfast share."""
    return competition.offers_per_advertiser(searches(spark, tables_dir))


def offer_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser, missing values inside the nested results."""
    return competition.offer_null_report(searches(spark, tables_dir))


def dedupe_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with exact repeats removed."""
    return quality.dedupe_searches(searches(spark, tables_dir))


def advertiser_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser spellings that differ only by case, spaces or Unicode form."""
    return quality.advertiser_name_variants(searches(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers far below or above their hotel's median price."""
    offers = flatten.flatten_offers(searches(spark, tables_dir), keep=["userid", "unix_time"])
    return quality.price_outliers(offers)


def advertiser_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expensive each advertiser is for the same hotels as others."""
    return price_levels.advertiser_price_levels(flatten.offers(searches(spark, tables_dir)))


def advertiser_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and advertiser, the share of searches listing it."""
    return competition.advertiser_daily_coverage(searches(spark, tables_dir))


def hotel_daily_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and hotel, the median, lowest and highest best price shown by searches."""
    return competition.hotel_daily_price_index(searches(spark, tables_dir))


# --- approximate ------------------------------------------------------------------------------


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_distinct_users_per_day(searches(spark, tables_dir))


def approx_distinct_hotels_per_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hotels per advertiser."""
    return approx.approx_distinct_hotels_per_advertiser(searches(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per advertiser."""
    return approx.approx_price_quantiles(flatten.offers(searches(spark, tables_dir)))


def sample_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent sample of stored rows."""
    return approx.sample_searches(searches(spark, tables_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# --- graph and models -------------------------------------------------------------------------


def co_searched_hotel_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel pairs listed together in at least five searches."""
    return graph.co_searched_hotel_pairs(searches(spark, tables_dir))


def hotel_co_search_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of hotels often searched together."""
    return graph.hotel_co_search_components(searches(spark, tables_dir))


def hotel_price_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels clustered by price profile."""
    offers = flatten.flatten_offers(searches(spark, tables_dir), keep=["date_of_search"])
    return learning.hotel_price_clusters(offers)


def breakfast_offer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of a model predicting the breakfast flag of a deal."""
    offers = flatten.flatten_offers(searches(spark, tables_dir), keep=["userid", "unix_time"])
    _, metrics = learning.breakfast_offer_model(offers)
    return metrics
