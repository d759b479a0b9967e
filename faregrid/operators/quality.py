"""Data-quality checks on staged and stored searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.names import normalized
from faregrid.schema import (
    DAY,
    HOTELRESULTS,
    PLAUSIBLE_END_SECOND,
    PLAUSIBLE_FIRST_SECOND,
    UNIX_TIME,
    USERID,
)
from faregrid.session import search_day, written


def clean_searches(staged: DataFrame) -> DataFrame:
    """Rows having both a user and a time. An empty user and a NULL or empty result are kept."""
    return staged.where(F.col(USERID).isNotNull() & F.col(UNIX_TIME).isNotNull())


def with_search_day(clean: DataFrame) -> DataFrame:
    """All columns plus ``date_of_search``, the UTC day of the search time."""
    return clean.withColumn(DAY, search_day(F.col(UNIX_TIME)))


def epoch_outliers(
    staged: DataFrame,
    first_second: int = PLAUSIBLE_FIRST_SECOND,
    end_second: int = PLAUSIBLE_END_SECOND,
) -> DataFrame:
    """Rows whose time is set but outside ``[first_second, end_second)``, e.g. milliseconds."""
    t = F.col(UNIX_TIME)
    return staged.where(t.isNotNull() & ((t < first_second) | (t >= end_second))).select(
        USERID, UNIX_TIME
    )


def canonical_result(hotelresults: Column) -> Column:
    """A comparable form of the nested result: maps become key-sorted entry arrays.

    Two results are equal when they hold the same hotel keys with equal values regardless of
    entry order, advertiser maps likewise, deal lists element by element. NULL stays distinct
    from empty at every level. Unlike maps, the arrays can be grouped and compared.
    """
    def advertisers(hotel: Column) -> Column:
        return F.when(
            hotel.isNotNull(),
            F.struct(F.array_sort(F.map_entries(hotel["advertisers"])).alias("advertisers")),
        )

    entries = F.transform(
        F.map_entries(hotelresults),
        lambda e: F.struct(e["key"].alias("k"), advertisers(e["value"]).alias("v")),
    )
    return F.array_sort(entries)


def result_from_canonical(canonical: Column) -> Column:
    """The nested result map rebuilt from :func:`canonical_result` (entries in key order)."""
    def hotel(v: Column) -> Column:
        return F.when(
            v.isNotNull(), F.struct(F.map_from_entries(v["advertisers"]).alias("advertisers"))
        )

    return F.map_from_entries(
        F.transform(canonical, lambda e: F.struct(e["k"].alias("key"), hotel(e["v"]).alias("value")))
    )


def dedupe_searches(searches: DataFrame) -> DataFrame:
    """One row per class of exactly equal stored rows.

    A row whose hash no other row has is kept where it is. Only rows that share a hash are compared,
    by all columns with the result in canonical form, so few rows are moved unless most are copies.
    The result map is rebuilt from the canonical form: the same entries, in key order.
    """
    columns = [USERID, UNIX_TIME, DAY, "_canon"]
    keyed = searches.select(USERID, UNIX_TIME, DAY, canonical_result(F.col(HOTELRESULTS)).alias("_canon"))
    keyed = keyed.withColumn("_hash", F.xxhash64(*columns))
    counts = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    shared = written(counts.where(F.col("_rows") > 1).select("_hash"), "shared-hashes")
    single = keyed.join(shared, "_hash", "left_anti").select(*columns)
    distinct = keyed.join(shared, "_hash", "left_semi").select(*columns).distinct()
    return single.unionByName(distinct).select(
        USERID, UNIX_TIME, result_from_canonical(F.col("_canon")).alias(HOTELRESULTS), DAY
    )


def advertiser_entries(searches: DataFrame) -> DataFrame:
    """One row per advertiser entry: name and the number of deals listed under it."""
    return searches.select(F.explode(HOTELRESULTS).alias("hotelid", "hotel")).select(
        F.explode("hotel.advertisers").alias("advertiser", "deals")
    )


def advertiser_name_variants(searches: DataFrame) -> DataFrame:
    """Advertiser spellings whose normal form is shared with at least one other spelling.

    Offers are counted per exact spelling first; only those distinct spellings are normalised.
    """
    spellings = (
        advertiser_entries(searches)
        .groupBy(F.col("advertiser").alias("spelling"))
        .agg(F.sum(F.coalesce(F.array_size("deals"), F.lit(0))).cast("long").alias("offers"))
    )
    named = spellings.withColumn("normal_name", normalized("spelling"))
    per_form = Window.partitionBy("normal_name")
    shared = named.withColumn("_spellings", F.count(F.lit(1)).over(per_form))
    return shared.where(F.col("_spellings") >= 2).select("spelling", "normal_name", "offers")


def hotel_medians(offers: DataFrame) -> DataFrame:
    """Per hotel, the ceil(n/2)-th smallest of its n non-NULL prices, repeats counted.

    Prices are counted per (hotel, price) map-side; a running total over a hotel's distinct
    prices finds the median, so no task sorts a popular hotel's offers.
    """
    counts = (
        offers.where(F.col("eurocents").isNotNull())
        .groupBy("hotelid", "eurocents")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hotel = Window.partitionBy("hotelid")
    running = Window.partitionBy("hotelid").orderBy("eurocents").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = counts.select(
        "hotelid",
        "eurocents",
        F.sum("n").over(running).alias("_upto"),
        F.sum("n").over(hotel).alias("_total"),
    )
    median_rows = cumulative.where(F.col("_upto") >= F.ceil(F.col("_total") / 2))
    return median_rows.groupBy("hotelid").agg(F.min("eurocents").alias("hotel_median"))


def price_outliers(flat: DataFrame) -> DataFrame:
    """Offers priced below a third or above three times their hotel's median price."""
    medians = hotel_medians(flat)
    priced = flat.where(F.col("eurocents").isNotNull())
    joined = priced.join(medians, on="hotelid", how="inner")
    p = F.col("eurocents").cast("long")
    m = F.col("hotel_median").cast("long")
    return joined.where((3 * p < m) | (p > 3 * m)).select(
        USERID, UNIX_TIME, "hotelid", "advertiser", "eurocents", "breakfast", "hotel_median"
    )
