"""How advertisers compete for the same hotel within a search.

A contest is one hotel entry of one stored row. An advertiser bids when it has a priced deal
there; its bid is its lowest such price. Bids are computed inside each row with higher-order
functions, so only one small row per (contest, advertiser) reaches the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.arrays import let
from faregrid.schema import DAY, HOTELRESULTS

# Per hotel entry of a result map: hotel id and the array of (advertiser, bid) for advertisers
# with at least one non-NULL price.
CONTEST_BIDS_SQL = (
    "transform(map_entries(`{m}`), e -> named_struct('hotelid', e.key, 'bids', "
    "filter(transform(map_entries(e.value.advertisers), a -> named_struct("
    "'advertiser', a.key, 'bid', array_min(transform(a.value, d -> d.eurocents)))), "
    "b -> b.bid IS NOT NULL)))"
)


def contests(searches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per contest with at least one bid: ``keep`` columns, ``hotelid`` and ``bids``."""
    rows = searches.select(
        *(keep or []), F.inline(F.expr(CONTEST_BIDS_SQL.replace("{m}", HOTELRESULTS)))
    )
    return rows.where(F.size("bids") > 0)


def advertiser_win_share(searches: DataFrame) -> DataFrame:
    """Per advertiser, contests entered, contests won (tied lowest bids all win), and the share."""
    with_low = contests(searches).select(
        F.array_min(F.transform("bids", lambda b: b["bid"])).alias("low"),
        F.explode("bids").alias("b"),
    )
    totals = with_low.groupBy(F.col("b.advertiser").alias("advertiser")).agg(
        F.count(F.lit(1)).alias("contests"),
        F.count_if(F.col("b.bid") == F.col("low")).alias("wins"),
    )
    return totals.select(
        "advertiser",
        "contests",
        "wins",
        (F.col("wins") / F.col("contests")).cast("double").alias("win_share"),
    )


def price_spread_per_hotel(searches: DataFrame) -> DataFrame:
    """Per hotel, contests with two or more bidders, their mean and largest price spread."""
    bid_prices = F.transform("bids", lambda b: b["bid"])
    spreads = (
        contests(searches)
        .where(F.size("bids") >= 2)
        .select("hotelid", (F.array_max(bid_prices) - F.array_min(bid_prices)).alias("spread"))
    )
    return spreads.groupBy("hotelid").agg(
        F.count(F.lit(1)).alias("contests"),
        F.avg("spread").cast("double").alias("avg_spread"),
        F.max("spread").cast("int").alias("max_spread"),
    )


def hotel_price_stats(offers: DataFrame) -> DataFrame:
    """Per hotel: offers, priced offers, lowest, highest and mean price, distinct advertisers."""
    return offers.groupBy("hotelid").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("eurocents").alias("priced"),
        F.min("eurocents").alias("min_price"),
        F.max("eurocents").alias("max_price"),
        F.avg("eurocents").cast("double").alias("avg_price"),
        F.countDistinct("advertiser").alias("advertisers"),
    )


ADVERTISER_RECORD = (
    "struct<advertiser:string,hotelid:int,deals:bigint,with_breakfast:bigint,flagged:bigint,"
    "search:int>"
)


def _advertiser_records(hotelresults: Column) -> Column:
    """Per row: one record per advertiser entry, plus one per distinct advertiser name.

    Entry records carry the hotel and deal counts; name records (``search`` = 1) count the row
    once for each advertiser it lists. Both kinds share one type so one aggregation reads them.
    """
    def entry(h: Column, a: Column) -> Column:
        deals = a["value"]
        return F.struct(
            a["key"].alias("advertiser"),
            h["key"].alias("hotelid"),
            F.coalesce(F.array_size(deals), F.lit(0)).cast("long").alias("deals"),
            F.coalesce(F.array_size(F.filter(deals, lambda d: d["breakfast"])), F.lit(0))
            .cast("long").alias("with_breakfast"),
            F.coalesce(F.array_size(F.filter(deals, lambda d: d["breakfast"].isNotNull())), F.lit(0))
            .cast("long").alias("flagged"),
            F.lit(0).alias("search"),
        )

    entries = F.flatten(F.transform(
        F.map_entries(hotelresults),
        lambda h: F.transform(
            F.coalesce(
                F.map_entries(h["value"]["advertisers"]),
                F.array().cast("array<struct<key:string,value:array<struct<eurocents:int,breakfast:boolean>>>>"),
            ),
            lambda a: entry(h, a),
        ),
    ))

    def with_names(records: Column) -> Column:
        names = F.array_distinct(F.transform(records, lambda r: r["advertiser"]))
        name_records = F.transform(names, lambda n: F.struct(
            n.alias("advertiser"),
            F.lit(None).cast("int").alias("hotelid"),
            F.lit(0).cast("long").alias("deals"),
            F.lit(0).cast("long").alias("with_breakfast"),
            F.lit(0).cast("long").alias("flagged"),
            F.lit(1).alias("search"),
        ))
        return F.concat(records, name_records)

    return let(entries, with_names, f"array<{ADVERTISER_RECORD}>")


def offers_per_advertiser(searches: DataFrame) -> DataFrame:
    """Per advertiser: deals, distinct hotels, searches it appears in, and its breakfast share.

    One pass over the table: each row yields its advertiser entries and its distinct advertiser
    names as records of one shape, and a single aggregation per advertiser reads both. Deal counts
    come from the list sizes, without expanding deals.
    """
    records = searches.select(F.inline(_advertiser_records(F.col(HOTELRESULTS))))
    totals = records.groupBy("advertiser").agg(
        F.sum("deals").alias("offers"),
        F.countDistinct("hotelid").alias("hotels"),
        F.sum("search").cast("long").alias("searches"),
        F.sum("with_breakfast").alias("_true"),
        F.sum("flagged").alias("_flagged"),
    )
    return totals.select(
        "advertiser",
        "offers",
        "hotels",
        "searches",
        F.when(F.col("_flagged") > 0, F.col("_true") / F.col("_flagged"))
        .cast("double")
        .alias("breakfast_share"),
    )


def offer_null_report(searches: DataFrame) -> DataFrame:
    """Per advertiser: entries, NULL and empty deal lists, deals, NULL prices and NULL flags.

    A NULL deal element counts as a deal whose price and flag are both missing.
    """
    entries = searches.select(
        F.explode(HOTELRESULTS).alias("hotelid", "hotel")
    ).select(F.explode("hotel.advertisers").alias("advertiser", "deals"))

    def count_where(pred):
        return F.sum(F.coalesce(F.array_size(F.filter("deals", pred)), F.lit(0))).cast("long")

    return entries.groupBy("advertiser").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("deals").isNull()).alias("null_lists"),
        F.count_if(F.array_size("deals") == 0).alias("empty_lists"),
        F.sum(F.coalesce(F.array_size("deals"), F.lit(0))).cast("long").alias("deals"),
        count_where(lambda d: d.isNull() | d["eurocents"].isNull()).alias("null_prices"),
        count_where(lambda d: d.isNull() | d["breakfast"].isNull()).alias("null_flags"),
    )



def advertiser_daily_coverage(searches: DataFrame) -> DataFrame:
    """Per day and advertiser spelling: searches listing it, the day's searches, and the share.

    A sudden drop in an advertiser's share flags a broken feed. Each row counts an advertiser
    once, through the row's distinct advertiser names.
    """
    names_per_row = F.array_distinct(
        F.flatten(F.transform(F.map_values(HOTELRESULTS), lambda h: F.coalesce(
            F.map_keys(h["advertisers"]), F.array().cast("array<string>"))))
    )
    listed = (
        searches.select(DAY, F.explode(names_per_row).alias("advertiser"))
        .groupBy(DAY, "advertiser")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    per_day = searches.groupBy(DAY).agg(F.count(F.lit(1)).alias("day_searches"))
    joined = listed.join(per_day, on=DAY, how="inner")
    return joined.select(
        DAY,
        "advertiser",
        "searches",
        "day_searches",
        (F.col("searches") / F.col("day_searches")).cast("double").alias("share"),
    )


def hotel_daily_price_index(searches: DataFrame) -> DataFrame:
    """Per day and hotel, the best price a search showed: contests, median, lowest and highest.

    Each contest (hotel entry of a search with a priced deal) contributes its lowest bid. The
    median is the ceil(n/2)-th smallest of the day's n contest prices, found by a running total
    over distinct prices, so a popular hotel's contests are never sorted in one task.
    """
    lows = contests(searches, keep=[DAY]).select(
        DAY, "hotelid", F.array_min(F.transform("bids", lambda b: b["bid"])).alias("low")
    )
    counts = lows.groupBy(DAY, "hotelid", "low").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(DAY, "hotelid")
    running = group.orderBy("low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = counts.select(
        DAY,
        "hotelid",
        "low",
        F.sum("n").over(running).alias("_upto"),
        F.sum("n").over(group).alias("contests"),
    )
    return (
        cumulative.groupBy(DAY, "hotelid")
        .agg(
            F.first("contests").alias("contests"),
            F.min(F.when(F.col("_upto") >= F.ceil(F.col("contests") / 2), F.col("low"))).alias(
                "median_best_price"
            ),
            F.min("low").alias("lowest_best_price"),
            F.max("low").alias("highest_best_price"),
        )
    )
