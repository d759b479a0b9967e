"""Cheapest prices per advertiser and hotel, in the aggregate and the ranked forms.

Hot pairs are expected: a popular hotel listed by a big advertiser can carry a large share of all
offers. No operator here therefore sorts the raw offers of such a pair. Offers are first counted per
(pair, price) with map-side partial aggregation, which bounds what any one task receives by the
number of distinct prices of a pair rather than by its offers; ranks and first-rank rows are
then derived from those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.schema import DAY

PAIR = ["advertiser", "hotelid"]

# Rows produced from one (pair, price) count in one generator step; larger counts are split into
# chunks that are spread over tasks before they are expanded.
EXPANSION_CHUNK = 100_000

# Offers of one hotel that a single task still sorts.
BUSY_HOTEL = 1_000_000

# Sort key standing for a NULL price: below every int price.
NULL_FIRST_KEY = -(2**63)


def cheapest_price(offers: DataFrame) -> DataFrame:
    """Lowest non-NULL price per (advertiser, hotelid); NULL when every price of a pair is NULL."""
    return offers.groupBy(*PAIR).agg(F.min("eurocents").alias("cheapest_price"))


def cheapest_price_per_day(offers: DataFrame) -> DataFrame:
    """Lowest price per search day, advertiser and hotel."""
    return offers.groupBy(DAY, *PAIR).agg(F.min("eurocents").alias("cheapest_price"))


def price_counts(offers: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Number of offers per key and price (NULL price included): ``keys``, ``eurocents``, ``n``."""
    keys = keys or PAIR
    return offers.groupBy(*keys, "eurocents").agg(F.count(F.lit(1)).alias("n"))


def expand_counts(counted: DataFrame, count_col: str, columns: list[str]) -> DataFrame:
    """Turn rows carrying a multiplicity back into that many copies of ``columns``.

    Counts are cut into chunks of at most ``EXPANSION_CHUNK`` copies and the (small) chunk rows
    are redistributed before expansion, so a huge tie group is produced by many tasks. The counts
    are computed once: one path serves every count, with no branching of the plan.
    """
    chunk = F.lit(EXPANSION_CHUNK).cast("long")
    n = F.col(count_col).cast("long")
    chunks = counted.select(
        *columns,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))).alias("_chunk"),
    )
    spread = chunks.repartition(*columns, "_chunk")
    size = F.least(chunk, F.col("_n") - F.col("_chunk") * chunk).cast("int")
    return spread.select(*columns, F.explode(F.array_repeat(F.lit(True), size)).alias("_copy")).drop(
        "_copy"
    )


def cheapest_price_with_ties(offers: DataFrame) -> DataFrame:
    """Every offer at its pair's first rank by ascending price (NULL first), ties each kept.

    Equivalent to ``rank() OVER (PARTITION BY advertiser, hotelid ORDER BY eurocents) = 1``, but
    computed from per-price counts: the first price of each pair and its multiplicity.
    """
    counts = price_counts(offers)
    # NULL-first ascending order as one long: NULL below every int price. Both aggregates keep
    # primitive buffers, so the merge stays a hash aggregation.
    order_key = F.when(F.col("eurocents").isNull(), F.lit(NULL_FIRST_KEY)).otherwise(
        F.col("eurocents").cast("long")
    )
    first = counts.groupBy(*PAIR).agg(
        F.min(order_key).alias("_key"), F.min_by("n", order_key).alias("n")
    )
    firsts = first.select(
        *PAIR,
        F.when(F.col("_key") != F.lit(NULL_FIRST_KEY), F.col("_key").cast("int")).alias(
            "cheapest_price"
        ),
        "n",
    )
    return expand_counts(firsts, "n", [*PAIR, "cheapest_price"])


def price_ranks(offers: DataFrame) -> DataFrame:
    """Rank of each distinct (pair, price): 1 plus the offers of the pair that sort before it.

    The window runs over distinct prices of a pair, not over its offers.
    """
    counts = price_counts(offers)
    before = Window.partitionBy(*PAIR).orderBy(
        F.col("eurocents").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *PAIR,
        "eurocents",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).cast("int").alias("rank"),
    )


def rank_offers(flat: DataFrame) -> DataFrame:
    """Every offer with its rank by ascending price (NULL first) within advertiser and hotel.

    Ties share a rank and the next rank leaves a gap. Offers are shuffled once, by hotel: the offers that
    a search lists for a hotel then travel side by side, and what they have in common compresses well.
    Hotels with more than ``BUSY_HOTEL`` offers would keep one task busy, so their offers get their ranks
    from per-price counts.
    """
    sizes = flat.groupBy("hotelid").agg(F.count(F.lit(1)).alias("n"))
    busy = [r["hotelid"] for r in sizes.where(F.col("n") > BUSY_HOTEL).select("hotelid").collect()]
    by_price = Window.partitionBy("hotelid", "advertiser").orderBy(F.col("eurocents").asc_nulls_first())
    if not busy:
        return flat.repartition("hotelid").select("*", F.rank().over(by_price).alias("rank"))
    is_busy = F.coalesce(F.col("hotelid").isin(busy), F.lit(False))
    ranked = flat.where(~is_busy).repartition("hotelid").select("*", F.rank().over(by_price).alias("rank"))
    return ranked.unionByName(_rank_by_counts(flat.where(is_busy)))


def _rank_by_counts(flat: DataFrame) -> DataFrame:
    """Like :func:`rank_offers`, without sorting a hotel's offers in one task.

    Offers are joined to the per-price ranks on the pair and a NULL-safe price match; adaptive execution
    splits a skewed join key.
    """
    ranks = price_ranks(flat).select(
        F.col("advertiser").alias("_advertiser"),
        F.col("hotelid").alias("_hotelid"),
        F.col("eurocents").alias("_price"),
        "rank",
    )
    joined = flat.join(
        ranks,
        on=[
            F.col("advertiser") == F.col("_advertiser"),
            F.col("hotelid") == F.col("_hotelid"),
            F.col("eurocents").eqNullSafe(F.col("_price")),
        ],
        how="inner",
    )
    return joined.select(*flat.columns, "rank")


def cheapest_price_trend(per_day: DataFrame) -> DataFrame:
    """Per pair and listed day, the cheapest price and its change from the pair's previous day.

    The window partitions per-day minima by pair, so a partition holds one row per day.
    """
    priced = per_day.where(F.col("cheapest_price").isNotNull())
    by_day = Window.partitionBy(*PAIR).orderBy(DAY)
    previous_day = F.lag(DAY).over(by_day)
    previous_price = F.lag("cheapest_price").over(by_day)
    return priced.select(
        *PAIR,
        DAY,
        "cheapest_price",
        previous_day.alias("previous_day"),
        previous_price.alias("previous_price"),
        (F.col("cheapest_price") - previous_price).alias("change"),
    )


def cheapest_advertiser_per_hotel(offers: DataFrame) -> DataFrame:
    """For each hotel, every advertiser whose offers reach the hotel's lowest price."""
    pair_min = (
        offers.where(F.col("eurocents").isNotNull())
        .groupBy("hotelid", "advertiser")
        .agg(F.min("eurocents").alias("pair_min"))
    )
    hotel = Window.partitionBy("hotelid")
    with_hotel_min = pair_min.withColumn("cheapest_price", F.min("pair_min").over(hotel))
    return with_hotel_min.where(F.col("pair_min") == F.col("cheapest_price")).select(
        "hotelid", "advertiser", "cheapest_price"
    )
