"""Breakfast deals and per-search breakfast price lists.

Two list forms exist on purpose. The grouped form merges every stored row that shares a search
key (user and time) and needs two aggregation shuffles; the row-local form treats each stored row
on its own and needs none. They differ on repeated keys and on hotels whose breakfast prices are
all NULL, so both are offered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.breakfast import (
    cheapest_prices_per_hotel_breakfast,
    has_priced_breakfast,
    hotel_breakfast_minima,
    nonempty_breakfast_price_list,
)
from faregrid.schema import DAY, HOTELRESULTS, UNIX_TIME, USERID, require_hotelresults

SEARCH_KEY = [USERID, UNIX_TIME]


def breakfast_offers(flat: DataFrame) -> DataFrame:
    """Offers whose breakfast flag is true; FALSE and NULL flags are dropped."""
    return flat.where(F.col("breakfast"))


def cheapest_breakfast_per_hotel(searches: DataFrame) -> DataFrame:
    """Cheapest breakfast deal per search key and hotel, across advertisers and rows of the key.

    Each row is first reduced to one (hotel, minimum) pair per hotel with a breakfast deal inside
    the row; the shuffle then carries those pairs, pre-aggregated map-side, instead of deals.
    """
    per_row = searches.select(
        USERID, UNIX_TIME, F.inline(hotel_breakfast_minima(HOTELRESULTS))
    )
    return per_row.groupBy(*SEARCH_KEY, "hotelid").agg(
        F.min("price").alias("cheapest_price_by_hotel")
    )


def breakfast_prices_grouped(searches: DataFrame) -> DataFrame:
    """Per search key, each hotel's cheapest breakfast price in ascending hotel id order.

    Rows sharing a key merge; NULL minima are left out, so a key whose breakfast prices are all
    NULL gets an empty list. The list step collects at most one entry per hotel of a key, so its
    size is bounded by hotels, never by repeated rows.
    """
    per_hotel = cheapest_breakfast_per_hotel(searches)
    grouped = per_hotel.groupBy(*SEARCH_KEY).agg(
        F.sort_array(F.collect_list(F.struct("hotelid", "cheapest_price_by_hotel"))).alias("hotels")
    )
    return grouped.select(
        *SEARCH_KEY,
        F.array_compact(F.transform("hotels", lambda h: h["cheapest_price_by_hotel"])).alias(
            "cheapest_prices"
        ),
    )


def breakfast_prices_rowlocal(searches: DataFrame) -> DataFrame:
    """Per stored row, its breakfast price list; rows without any such price give no row.

    Narrow: the plan has no exchange, and the list is evaluated once per row.
    """
    require_hotelresults(searches)
    return searches.select(
        USERID, UNIX_TIME, nonempty_breakfast_price_list(HOTELRESULTS).alias("cheapest_prices")
    )


def breakfast_prices_column(searches: DataFrame) -> DataFrame:
    """Every stored row with its breakfast price list, NULL when the list would be empty.

    The result column type is checked first, so a wrongly shaped input fails before any read.
    """
    require_hotelresults(searches)
    return searches.select(
        USERID, UNIX_TIME, cheapest_prices_per_hotel_breakfast(HOTELRESULTS).alias("cheapest_prices")
    )


def breakfast_premium(offers: DataFrame) -> DataFrame:
    """Per advertiser and hotel, cheapest breakfast deal minus cheapest deal without breakfast."""
    priced = offers.where(F.col("eurocents").isNotNull() & F.col("breakfast").isNotNull())
    minima = priced.groupBy("advertiser", "hotelid").agg(
        F.min(F.when(F.col("breakfast"), F.col("eurocents"))).alias("with_breakfast"),
        F.min(F.when(~F.col("breakfast"), F.col("eurocents"))).alias("without_breakfast"),
    )
    both = minima.where(
        F.col("with_breakfast").isNotNull() & F.col("without_breakfast").isNotNull()
    )
    return both.select(
        "advertiser",
        "hotelid",
        "with_breakfast",
        "without_breakfast",
        (F.col("with_breakfast") - F.col("without_breakfast")).alias("premium"),
    )


def daily_breakfast_availability(searches: DataFrame) -> DataFrame:
    """Per day, searches and how many of them list at least one priced breakfast deal."""
    has_priced = has_priced_breakfast(HOTELRESULTS)
    daily = searches.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.coalesce(has_priced, F.lit(False))).alias("with_breakfast"),
    )
    return daily.select(
        DAY,
        "searches",
        "with_breakfast",
        (F.col("with_breakfast") / F.col("searches")).cast("double").alias("share"),
    )
