"""Lateral expansion of the nested search result into hotels, advertisers and deals.

Each level is a generator over a row's own collection, so the expansion is narrow: no shuffle,
and whole-stage code generation covers the chain. Generators are the plain (not ``_outer``)
forms, so a NULL or empty collection yields no row, while NULL values inside a collection still
yield their row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.schema import DAY, HOTELRESULTS, UNIX_TIME, USERID


def _parents(df: DataFrame, keep: list[str] | None) -> list[str]:
    if keep is not None:
        return keep
    return [c for c in (USERID, UNIX_TIME, DAY) if c in df.columns]


def explode_hotels(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hotel entry: the search's columns, ``hotelid`` and the ``advertisers`` struct."""
    parents = _parents(df, keep)
    return df.select(
        *parents, F.explode(HOTELRESULTS).alias("hotelid", "advertisers")
    )


def explode_advertisers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per advertiser entry of each hotel: parents, hotel, ``advertiser`` and ``deals``."""
    parents = _parents(df, keep)
    hotels = explode_hotels(df, parents)
    return hotels.select(
        *parents,
        "hotelid",
        F.explode(F.col("advertisers").getField("advertisers")).alias("advertiser", "deals"),
    )


def flatten_offers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per deal: parents, hotel, advertiser, ``eurocents`` and ``breakfast``.

    A NULL deal element gives a row whose price and flag are both NULL; duplicates are kept.
    """
    parents = _parents(df, keep)
    advertisers = explode_advertisers(df, parents)
    deal = F.explode("deals").alias("deal")
    return advertisers.select(*parents, "hotelid", "advertiser", deal).select(
        *parents,
        "hotelid",
        "advertiser",
        F.col("deal.eurocents").alias("eurocents"),
        F.col("deal.breakfast").alias("breakfast"),
    )


def offers(df: DataFrame) -> DataFrame:
    """Offers carrying only hotel, advertiser, price and flag: the columns price reports need.

    Selecting before the generators lets Catalyst prune the scan to the result column.
    """
    return flatten_offers(df, keep=[])

