"""Per-search breakfast price lists, computed inside each row.

For one search, a hotel's price is the lowest non-NULL price among the deals of all its
advertisers that include breakfast; hotels without such a deal add nothing. The list holds these
prices in ascending hotel id order, equal prices of different hotels all kept. NULL values at any
level of the nested result are skipped.

The expression uses only built-in higher-order functions, so it runs in the JVM on each row with
no shuffle and no Python worker. The same text backs the DataFrame helpers and the SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from faregrid.schema import HOTELRESULTS_DDL

SQL_FUNCTION_NAME = "cheapest_prices_per_hotel_breakfast"

# Breakfast deals of one hotel struct ``{h}``: its advertisers' deal lists, NULL lists removed,
# concatenated, keeping deals whose flag is true.
_HOTEL_BREAKFAST_DEALS = (
    "flatten(array_compact(transform(map_values({h}.advertisers), "
    "deals -> filter(deals, d -> d.breakfast))))"
)

# Per hotel of a result map ``{m}``: hotel id and lowest non-NULL breakfast price, for hotels
# that have at least one breakfast deal (the price is NULL when all their prices are NULL).
HOTEL_BREAKFAST_MINIMA_SQL = (
    "transform("
    "filter(transform(map_entries({m}), e -> named_struct('hotelid', e.key, 'deals', "
    + _HOTEL_BREAKFAST_DEALS.format(h="e.value")
    + ")), h -> size(h.deals) > 0), "
    "h -> named_struct('hotelid', h.hotelid, "
    "'price', array_min(transform(h.deals, d -> d.eurocents))))"
)

# The row's list: per hotel, the lowest non-NULL breakfast price (NULL when it has none), sorted
# by hotel id, NULLs dropped; empty when no hotel has a priced breakfast deal.
BREAKFAST_PRICE_LIST_SQL = (
    "array_compact(transform(array_sort(transform(map_entries({m}), e -> named_struct("
    "'hotelid', e.key, 'price', array_min(transform(filter("
    "flatten(array_compact(map_values(e.value.advertisers))), d -> d.breakfast), "
    "d -> d.eurocents))))), x -> x.price))"
)

# Whether a result map ``{m}`` lists any deal with breakfast and a price; stops at the first.
HAS_PRICED_BREAKFAST_SQL = (
    "exists(map_values({m}), h -> exists(flatten(array_compact(map_values(h.advertisers))), "
    "d -> d.breakfast AND d.eurocents IS NOT NULL))"
)

# The list, or NULL when it is empty. The list is evaluated once: it is wrapped in a one-element
# array, kept only when non-empty, and read back with get (NULL when nothing is left).
BREAKFAST_PRICE_LIST_OR_NULL_SQL = (
    "get(filter(array(" + BREAKFAST_PRICE_LIST_SQL + "), l -> size(l) > 0), 0)"
)


def _sql_for(template: str, column: str) -> str:
    return template.replace("{m}", f"`{column}`")


def hotel_breakfast_minima(column: str = "hotelresults") -> Column:
    """Array of ``struct<hotelid:int, price:int>`` for hotels with a breakfast deal, map order."""
    return F.expr(_sql_for(HOTEL_BREAKFAST_MINIMA_SQL, column))


def has_priced_breakfast(column: str = "hotelresults") -> Column:
    """True when the row lists a breakfast deal with a price; NULL for a NULL result."""
    return F.expr(_sql_for(HAS_PRICED_BREAKFAST_SQL, column))


def breakfast_price_list(column: str = "hotelresults") -> Column:
    """The row's breakfast price list; empty (not NULL) when no hotel has a priced breakfast."""
    return F.expr(_sql_for(BREAKFAST_PRICE_LIST_SQL, column))


def cheapest_prices_per_hotel_breakfast(column: str = "hotelresults") -> Column:
    """The row's breakfast price list, NULL when it would be empty."""
    return F.expr(_sql_for(BREAKFAST_PRICE_LIST_OR_NULL_SQL, column))


def nonempty_breakfast_price_list(column: str = "hotelresults") -> Column:
    """Generator giving the row's list as one row when non-empty, and no row otherwise."""
    return F.explode(F.filter(F.array(breakfast_price_list(column)), lambda l: F.size(l) > 0))


def register_sql_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Make the list callable from SQL as ``name(hotelresults)`` for this session.

    Any earlier function of that name is dropped first, so registering is repeatable. The parameter has
    the type of the nested result. Spark casts an argument of another type to it if it can, such as a
    map with numbers written as text, and rejects others, such as a plain text, before a row is read.
    Use :func:`faregrid.schema.require_hotelresults` where only the exact type will do.
    """
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(f"CREATE TEMPORARY FUNCTION {name}{_SIGNATURE_AND_BODY}")
    return name


def create_lasting_function(spark: SparkSession, name: str) -> None:
    """Store the function in the catalog under ``name`` for all sessions, in place of an earlier one."""
    spark.sql(f"CREATE OR REPLACE FUNCTION {name}{_SIGNATURE_AND_BODY}")


_SIGNATURE_AND_BODY = (
    f"(hotelresults {HOTELRESULTS_DDL}) RETURNS array<int> "
    f"RETURN {_sql_for(BREAKFAST_PRICE_LIST_OR_NULL_SQL, 'hotelresults')}"
)
