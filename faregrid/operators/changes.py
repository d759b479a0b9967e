"""What changed between a user's searches: breakfast prices of repeated keys, and price drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.breakfast import hotel_breakfast_minima
from faregrid.schema import HOTELRESULTS, UNIX_TIME, USERID

KEY = [USERID, UNIX_TIME]

# Per hotel of a search, its lowest price over all advertisers; NULL when it has none.
HOTEL_MINIMA_SQL = (
    "transform(map_entries({m}), e -> named_struct('hotelid', e.key, 'price', "
    "array_min(transform(flatten(array_compact(map_values(e.value.advertisers))), d -> d.eurocents))))"
)


def hotel_minima(column: str = HOTELRESULTS) -> Column:
    """Array of ``struct<hotelid:int, price:int>``: each listed hotel's lowest price, NULL if it has none."""
    return F.expr(HOTEL_MINIMA_SQL.replace("{m}", f"`{column}`"))


def breakfast_list_changes(searches: DataFrame) -> DataFrame:
    """Per search key and hotel, the differing breakfast prices of the rows that share the key.

    ``prices`` are the distinct prices in ascending order; ``missing`` tells that some of the rows
    have none for the hotel. Only rows of repeated keys are expanded.
    """
    repeated = searches.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    prices = (
        searches.join(repeated, KEY)
        .select(*KEY, "_rows", F.inline(hotel_breakfast_minima(HOTELRESULTS)))
        .where(F.col("price").isNotNull())
    )
    compared = prices.groupBy(*KEY, "hotelid").agg(
        F.array_sort(F.collect_set("price")).alias("prices"),
        (F.count(F.lit(1)) < F.first("_rows")).alias("missing"),
    )
    return compared.where((F.size("prices") > 1) | F.col("missing"))


def price_drop_alerts(searches: DataFrame) -> DataFrame:
    """Per user and hotel, the latest price seen if it is below the one seen at the time before.

    A hotel listed without any price was not seen. Each task passes on at most two times of a user
    and hotel.
    """
    seen = (
        searches.select(*KEY, F.inline(hotel_minima()))
        .where(F.col("price").isNotNull())
        .groupBy(*KEY, "hotelid")
        .agg(F.min("price").alias("price"))
    )
    latest_first = Window.partitionBy(USERID, "hotelid").orderBy(F.desc(UNIX_TIME))
    sighting = F.struct(UNIX_TIME, "price")
    last_two = (
        seen.withColumn("_nth", F.row_number().over(latest_first))
        .where("_nth <= 2")
        .groupBy(USERID, "hotelid")
        .agg(F.max(sighting).alias("last"), F.min(sighting).alias("before"))
    )
    return last_two.where("last.price < before.price").select(
        USERID,
        "hotelid",
        F.col(f"last.{UNIX_TIME}").alias("seen_at"),
        F.col("last.price").alias("price"),
        F.col(f"before.{UNIX_TIME}").alias("previous_seen_at"),
        F.col("before.price").alias("previous_price"),
    )


def last_price_before_search(searches: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Per hotel entry of every search, its price and the latest one that an earlier search showed.

    Searches in the same second don't see each other; of several prices in one second the lowest
    counts. Time is cut into spans: a search looks for the latest earlier price within its span, and
    takes over what the spans before it end with if there is none. So no task gets all entries of a
    hotel, only those of one span.
    """
    entries = searches.select(USERID, UNIX_TIME, F.inline(hotel_minima())).withColumn(
        "_span", F.floor(F.col(UNIX_TIME) / span_seconds)
    )
    # The latest sighting, and in it the lowest price, is the greatest of these.
    sighting = F.when(F.col("price").isNotNull(), F.struct(F.col(UNIX_TIME).alias("at"), (-F.col("price")).alias("low")))
    earlier = Window.partitionBy("hotelid", "_span").orderBy(UNIX_TIME).rangeBetween(Window.unboundedPreceding, -1)
    spans_before = Window.partitionBy("hotelid").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = entries.groupBy("hotelid", "_span").agg(F.max(sighting).alias("_last")).select(
        "hotelid", "_span", F.max("_last").over(spans_before).alias("_carried")
    )
    found = entries.withColumn("_seen", F.max(sighting).over(earlier)).join(carried, ["hotelid", "_span"])
    last = F.coalesce("_seen", "_carried")
    return found.select(
        USERID, UNIX_TIME, "hotelid", "price", last["at"].alias("last_seen_at"), (-last["low"]).alias("last_price")
    )


def changed_minima(before: DataFrame, after: DataFrame) -> DataFrame:
    """Advertiser and hotel pairs whose ``cheapest_price`` differs between two tables of minima."""
    pair = ["advertiser", "hotelid"]
    both = before.withColumnRenamed("cheapest_price", "price_before").join(
        after.withColumnRenamed("cheapest_price", "price_after"), pair, "full"
    )
    return both.where(~F.col("price_before").eqNullSafe(F.col("price_after"))).select(*pair, "price_before", "price_after")
