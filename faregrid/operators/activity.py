"""Search activity: volumes per day, busiest users and hotels, and user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.schema import DAY, HOTELRESULTS, UNIX_TIME, USERID
from faregrid.session import SECONDS_PER_DAY

SESSION_GAP_SECONDS = 1800


def searches_per_day(searches: DataFrame) -> DataFrame:
    """Per stored day, its rows and its distinct users (the empty user id is a user)."""
    return searches.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct(USERID).alias("users")
    )


def search_size_distribution(searches: DataFrame) -> DataFrame:
    """How many searches list each number of hotels; NULL for a NULL result."""
    hotels = F.when(F.col(HOTELRESULTS).isNotNull(), F.size(HOTELRESULTS)).cast("int")
    return searches.groupBy(hotels.alias("hotels")).agg(F.count(F.lit(1)).alias("searches"))


def duplicate_search_keys(searches: DataFrame) -> DataFrame:
    """Search keys (user, time) held by two or more stored rows, with how many."""
    counts = searches.groupBy(USERID, UNIX_TIME).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def top_by_count(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Keys whose competition rank by descending count is at most ``k``, ties at the cut kept.

    ``rank`` is 1 plus the number of keys with a strictly larger count. No global sort of all
    keys is needed: the k-th largest count comes from a distributed top-k (each task keeps k
    values), and ranks come from the number of keys per distinct count above that cut, a table
    of at most k rows. The counts (one row per key) are checkpointed to the shared folder first,
    so the table behind them is scanned once.
    """
    counts = counts.checkpoint()
    top_counts = counts.select(count_col).orderBy(F.col(count_col).desc()).limit(k)
    cut_row = top_counts.agg(F.min(count_col).alias("cut")).first()
    if cut_row is None or cut_row["cut"] is None:
        return counts.select(key, count_col, F.lit(1).alias("rank")).limit(0)
    kept = counts.where(F.col(count_col) >= F.lit(cut_row["cut"]))
    per_count = kept.groupBy(count_col).agg(F.count(F.lit(1)).alias("_keys"))
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select(
        count_col, (F.coalesce(F.sum("_keys").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    ranked = kept.join(F.broadcast(ranks), on=count_col, how="inner")
    return ranked.where(F.col("rank") <= k).select(key, count_col, "rank")


def most_active_users(searches: DataFrame, k: int = 20) -> DataFrame:
    """Users with the most stored searches, competition-ranked, every user of rank <= k."""
    counts = searches.groupBy(USERID).agg(F.count(F.lit(1)).alias("searches"))
    return top_by_count(counts, USERID, "searches", k)


def hotel_search_counts(searches: DataFrame) -> DataFrame:
    """Per hotel id, the number of stored rows listing it (a key with a NULL value counts)."""
    keys = searches.select(F.explode(F.map_keys(HOTELRESULTS)).alias("hotelid"))
    return keys.groupBy("hotelid").agg(F.count(F.lit(1)).alias("searches"))


def top_hotels_by_searches(searches: DataFrame, k: int = 100) -> DataFrame:
    """Hotels appearing in the most stored searches, every hotel of rank <= k."""
    return top_by_count(hotel_search_counts(searches), "hotelid", "searches", k)


def user_search_sessions(searches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's searches into sessions broken by gaps longer than ``gap_seconds``.

    Rows are first collapsed to distinct (user, second) with their multiplicity, map-side. Sessions
    are built within each user's days, then joined where one goes on past midnight. So a shared or
    robotic user id is spread over tasks by day, and only its sessions meet in one task.
    """
    seconds = searches.groupBy(USERID, UNIX_TIME).agg(F.count(F.lit(1)).alias("searches")).select(
        USERID,
        F.floor(F.col(UNIX_TIME) / SECONDS_PER_DAY).alias("_day"),
        F.col(UNIX_TIME).alias("session_start"),
        F.col(UNIX_TIME).alias("session_end"),
        "searches",
    )
    within_days = _joined_spans(seconds, [USERID, "_day"], gap_seconds)
    return _joined_spans(within_days, [USERID], gap_seconds)


def _joined_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Spans of time that do not overlap, joined within ``keys`` across gaps up to ``gap_seconds``."""
    by_time = Window.partitionBy(*keys).orderBy("session_start")
    gap = F.col("session_start") - F.lag("session_end").over(by_time)
    starts = spans.withColumn("_start", F.when(gap <= gap_seconds, 0).otherwise(1))
    numbered = starts.withColumn(
        "_session", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("searches").alias("searches"),
    ).drop("_session")
