"""The search table in the session catalog.

Loading writes Parquet files by day to a location; this module names that location as a catalog
table partitioned by ``date_of_search`` (creating the database if it is missing) and drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.plans import ingest
from faregrid.schema import HOTELRESULTS_DDL
from faregrid.session import fresh_dir
from faregrid.sources.searches import read_lines, table_path

SEARCH_TABLE_DDL = f"userid string, unix_time bigint, hotelresults {HOTELRESULTS_DDL}, date_of_search string"


def create_search_table(spark: SparkSession, table: str, location: str) -> None:
    """Name the day-partitioned Parquet folder at ``location`` as catalog table ``table``.

    ``table`` may be qualified (``db.name``); the database is created if it does not exist. The
    day folders already present are registered as partitions.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({SEARCH_TABLE_DDL}) USING parquet "
        f"PARTITIONED BY (date_of_search) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def refresh_search_table(spark: SparkSession, table: str) -> None:
    """Pick up days added or replaced at the table's location by path-level writes."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")


def drop_search_table(spark: SparkSession, table: str) -> None:
    """Drop the catalog entry if it exists. The table is external: its files stay in place."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def table_lifecycle(spark: SparkSession, tables_dir: str, table: str = "faregrid.search_results") -> DataFrame:
    """Load landed lines into a fresh location, name it in the catalog, and read it back by SQL.

    Drops any earlier catalog entry of that name first, as a full refresh does. Returns the rows
    per day as the catalog table reports them.
    """
    location = fresh_dir(spark, "catalog-searches")
    drop_search_table(spark, table)
    ingest.ingest(spark, read_lines(spark, table_path(tables_dir, "search_lines")), location)
    create_search_table(spark, table, location)
    return spark.sql(
        f"SELECT date_of_search, count(*) AS searches FROM {table} GROUP BY date_of_search"
    )
