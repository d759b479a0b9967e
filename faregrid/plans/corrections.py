"""Corrections of a stored search table: re-delivered days by the table's name, and erasure of users."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import flatten, pricing
from faregrid.operators.changes import changed_minima
from faregrid.plans.ingest import clean_batch, replace_days
from faregrid.schema import DAY, SEARCH_SCHEMA, UNIX_TIME, USERID
from faregrid.session import folder_exists, scratch_tables, written
from faregrid.sources.searches import read_searches

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
MINIMA_SCHEMA = f"advertiser string, hotelid int, cheapest_price int, {DAY} string"


@contextmanager
def _only_days_with_rows(spark: SparkSession) -> Iterator[None]:
    """Overwriting a table replaces only the partitions that get rows, until the end of the block."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def replace_days_by_name(batch_with_day: DataFrame, table: str) -> None:
    """Replace the days of catalog table ``table`` that the batch holds; other days' files stay.

    The catalog learns of the new files at once, in this session and others.
    """
    rows = batch_with_day.select(*SEARCH_SCHEMA.names).hint("rebalance", DAY)
    with _only_days_with_rows(rows.sparkSession):
        rows.write.insertInto(table, overwrite=True)


def daily_minima(searches: DataFrame) -> DataFrame:
    """Cheapest price per day, advertiser and hotel, and a row without advertiser for each day.

    That row makes sure that replacing a day also replaces its minima if the new rows have no offer.
    """
    minima = pricing.cheapest_price_per_day(flatten.flatten_offers(searches, keep=[DAY]))
    days = searches.select(DAY).distinct()
    return minima.select("advertiser", "hotelid", "cheapest_price", DAY).unionByName(days, allowMissingColumns=True)


def correct_days(
    spark: SparkSession, staged: DataFrame, days: list[str], table: str, minima_dir: str, aside_dir: str
) -> DataFrame:
    """Replace ``days`` of a named table by a re-delivery; returns the cheapest prices that this changed.

    Rows of ``staged`` without user or time are dropped, those of other days are appended to
    ``aside_dir``. ``minima_dir`` keeps the minima of every day between corrections, so only corrected
    days are read again; the first correction makes it. If a correction breaks off, running it again
    finishes it and reports the same changes.
    """
    batch = clean_batch(staged)
    wanted = F.col(DAY).isin(days)
    batch.where(~wanted).write.mode("append").parquet(aside_dir)
    batch = batch.where(wanted)
    if not folder_exists(spark, f"{minima_dir}/_SUCCESS"):
        daily_minima(spark.table(table)).hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(minima_dir)
    replace_days_by_name(batch, table)

    with scratch_tables(spark) as keep:
        new = keep(daily_minima(batch), "corrected-minima")
        stored = spark.read.schema(MINIMA_SCHEMA).parquet(minima_dir)
        replaced = new.select(DAY).distinct()
        kept = stored.join(F.broadcast(replaced), DAY, "left_anti")  # a row per corrected day
        before, after = (
            rows.where(F.col("advertiser").isNotNull()).groupBy("advertiser", "hotelid")
            .agg(F.min("cheapest_price").alias("cheapest_price"))
            for rows in (stored, kept.unionByName(new))
        )
        changes = written(changed_minima(before, after), "price-changes")
        (
            new.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY).parquet(minima_dir)
        )
    return changes


def erase_inactive_users(spark: SparkSession, table_dir: str, cutoff: int) -> None:
    """Erase all rows of users without a search at or after ``cutoff`` from the stored table.

    Only days that hold such rows are written again; their old files go. Users compare exactly. Erasing
    again changes nothing. No copy of an erased row stays in the shared folder.
    """
    searches = read_searches(spark, table_dir)
    inactive = searches.groupBy(USERID).agg(F.max(UNIX_TIME).alias("_last")).where(F.col("_last") < cutoff)
    with scratch_tables(spark) as keep:
        gone = keep(inactive.select(USERID), "inactive-users")
        days = [r[DAY] for r in searches.select(USERID, DAY).join(gone, USERID, "left_semi").select(DAY).distinct().collect()]
        if not days:
            return
        stays = keep(read_searches(spark, table_dir, days=days).join(gone, USERID, "left_anti"), "kept-searches")
        left = {r[DAY] for r in stays.select(DAY).distinct().collect()}
        replace_days(stays.select(*SEARCH_SCHEMA.names), table_dir)
        nobody = stays.drop(DAY).where(F.lit(False))
        for day in set(days) - left:  # days whose every row is erased
            nobody.write.mode("overwrite").parquet(f"{table_dir}/{DAY}={day}")
