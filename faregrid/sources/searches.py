"""Reading the stored search table and staged batches.

The stored table is Parquet partitioned by ``date_of_search``. It is always read with the
declared schema, so the day stays a ``yyyy-MM-dd`` string (partition discovery would otherwise
turn it into a date) and no file footer has to be sampled to infer types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.schema import DAY, LINES_SCHEMA, RAW_SEARCH_SCHEMA, SEARCH_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_searches(
    spark: SparkSession,
    path: str,
    first_day: str | None = None,
    last_day: str | None = None,
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Stored searches, all four columns, optionally limited to some days.

    Day limits become filters on the partition column, which Spark prunes at planning time on a
    partitioned folder and pushes into the Parquet reader on a single file, so days outside the
    range are never read.
    """
    df = spark.read.schema(SEARCH_SCHEMA).parquet(path)
    if first_day is not None:
        df = df.where(F.col(DAY) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(DAY) <= F.lit(last_day))
    if days is not None:
        df = df.where(F.col(DAY).isin(list(days)))
    return df


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """A staged batch of decoded searches (user, time and result), malformed rows included."""
    return spark.read.schema(RAW_SEARCH_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed search lines: file name, line number, arrival time and the raw text."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Name a batch for this session only, so SQL can refer to it; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
