"""The breakfast price list for every session: a stored function and a view in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.functions.breakfast import SQL_FUNCTION_NAME, create_lasting_function
from faregrid.plans.catalog import SEARCH_TABLE_DDL, drop_search_table
from faregrid.sources.searches import table_path

VIEW_NAME = "daily_breakfast_prices"

# Per day, the searches that have a list, and the number, minimum and mean of all prices in the lists.
DAILY_BREAKFAST_PRICES_SQL = """
SELECT date_of_search,
       count(*) AS searches,
       sum(size(prices)) AS hotel_prices,
       min(array_min(prices)) AS lowest_price,
       sum(aggregate(prices, 0L, (total, price) -> total + price)) / sum(size(prices)) AS avg_price
FROM (SELECT date_of_search, {function}(hotelresults) AS prices FROM {table})
WHERE prices IS NOT NULL
GROUP BY date_of_search
"""


def publish_breakfast_prices(spark: SparkSession, location: str, database: str = "faregrid") -> str:
    """Name the stored searches at ``location`` in the catalog, with the function and the view on them.

    All three outlive the session as far as the catalog does. Publishing again replaces them. Returns
    the view's name.
    """
    table, function, view = (f"{database}.{name}" for name in ("search_results", SQL_FUNCTION_NAME, VIEW_NAME))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    drop_search_table(spark, table)
    spark.sql(f"CREATE TABLE {table} ({SEARCH_TABLE_DDL}) USING parquet LOCATION '{location}'")
    create_lasting_function(spark, function)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {DAILY_BREAKFAST_PRICES_SQL.format(table=table, function=function)}"
    )
    return view


def publish_breakfast_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the function and the view over the stored searches, and read the view from a new session."""
    view = publish_breakfast_prices(spark, table_path(tables_dir, "search_results"))
    return spark.newSession().table(view)
