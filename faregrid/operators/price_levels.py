"""How expensive advertisers are for the same hotels, although each lists a different mix of them.

Every logarithm of a price is explained by a number for its advertiser and one for its product, a hotel
with or without breakfast, such that the squared rest is least. The products' numbers follow from the
advertisers', which leaves a linear system with one unknown per advertiser. Conjugate gradients solve
it: each step sends a direction from the advertisers to the products and back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.graph import connected_components
from faregrid.session import scratch_tables, written

PRODUCT = ["hotelid", "breakfast"]
#: The steps end when no advertiser's prices are off by more than this on average, as a logarithm.
TOLERANCE = 1e-12


def _solved(cells: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``advertiser``, ``offers`` and ``level``: a least-squares solution, not yet shifted.

    ``cells`` has the ``n`` observations and the sum ``logs`` of their logarithms per advertiser and product.
    """
    products = keep(
        cells.groupBy(*PRODUCT).agg(F.sum("n").alias("of_product"), (F.sum("logs") / F.sum("n")).alias("mean")),
        "products",
    )
    state = keep(
        cells.join(products, PRODUCT)
        .groupBy("advertiser")
        .agg(F.sum("n").alias("offers"), F.sum(F.col("logs") - F.col("n") * F.col("mean")).alias("rest"))
        .withColumn("level", F.lit(0.0))
        .withColumn("direction", F.col("rest") / F.col("offers")),
        "levels",
    )
    size, worst = _remaining(state)
    while worst > TOLERANCE:
        sent = cells.join(state.select("advertiser", "direction"), "advertiser")
        means = sent.groupBy(*PRODUCT).agg((F.sum(F.col("n") * F.col("direction")) / F.sum("n")).alias("mean"))
        back = cells.join(means, PRODUCT).groupBy("advertiser").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))
        image = F.col("offers") * F.col("direction") - F.col("back")
        moved = keep(state.join(back, "advertiser").withColumn("image", image).drop("back"), "levels")
        curvature = moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        if curvature <= 0:  # only rounding errors are left
            break
        step = size / curvature
        state = moved.withColumn("level", F.col("level") + step * F.col("direction")).withColumn(
            "rest", F.col("rest") - step * F.col("image")
        ).drop("image")
        before = size
        size, worst = _remaining(state)
        state = state.withColumn("direction", F.col("rest") / F.col("offers") + size / before * F.col("direction"))
    return state.select("advertiser", "offers", "level")


def _remaining(state: DataFrame) -> tuple[float, float]:
    """The weighted square of what is not explained yet, and the most of it for one advertiser."""
    off = F.col("rest") / F.col("offers")
    size, worst = state.agg(F.sum(F.col("rest") * off), F.max(F.abs(off))).first()
    return size or 0.0, worst or 0.0


def advertiser_price_levels(offers: DataFrame) -> DataFrame:
    """Per advertiser, its ``offers``, ``price_level`` and ``linked_group``.

    A level of 1.05 is five percent above the average of the group's offers. Advertisers can only be
    compared if they share a product, or are linked through others that do; ``linked_group`` is the first
    name of those. Offers without a positive price or a breakfast flag don't count. Names compare exactly.
    """
    priced = offers.where((F.col("eurocents") > 0) & F.col("breakfast").isNotNull())
    with scratch_tables(offers.sparkSession) as keep:
        cells = keep(
            priced.groupBy("advertiser", *PRODUCT).agg(
                F.count(F.lit(1)).alias("n"), F.sum(F.log("eurocents")).alias("logs")
            ),
            "price-cells",
        )
        levels = _solved(cells, keep)
        # An advertiser is linked to the first one of each of its products.
        first = cells.groupBy(*PRODUCT).agg(F.min("advertiser").alias("dst"))
        links = cells.join(first, PRODUCT).select(F.col("advertiser").alias("src"), "dst")
        groups = connected_components(levels.select(F.col("advertiser").alias("id")), links).select(
            F.col("id").alias("advertiser"), F.col("label").alias("linked_group")
        )
        grouped = keep(levels.join(groups, "advertiser"), "grouped-levels")
        average = grouped.groupBy("linked_group").agg(
            (F.sum(F.col("offers") * F.col("level")) / F.sum("offers")).alias("average")
        )
        return written(
            grouped.join(average, "linked_group").select(
                "advertiser", "offers", F.exp(F.col("level") - F.col("average")).alias("price_level"), "linked_group"
            ),
            "price-levels",
        )
