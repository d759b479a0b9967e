"""Column names and types of the hotel-search tables.

A search is one user's query at one second. Its result, ``hotelresults``, maps a hotel id to a
one-field struct whose ``advertisers`` map sends an advertiser name to that advertiser's deals;
a deal is a price in euro cents and a breakfast flag.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERID = "userid"
UNIX_TIME = "unix_time"
HOTELRESULTS = "hotelresults"
DAY = "date_of_search"

DEAL_TYPE = T.StructType(
    [
        T.StructField("eurocents", T.IntegerType(), True),
        T.StructField("breakfast", T.BooleanType(), True),
    ]
)
DEALS_TYPE = T.ArrayType(DEAL_TYPE, True)
ADVERTISERS_TYPE = T.MapType(T.StringType(), DEALS_TYPE, True)
HOTEL_TYPE = T.StructType([T.StructField("advertisers", ADVERTISERS_TYPE, True)])
HOTELRESULTS_TYPE = T.MapType(T.IntegerType(), HOTEL_TYPE, True)

HOTELRESULTS_DDL = (
    "map<int,struct<advertisers:map<string,array<struct<eurocents:int,breakfast:boolean>>>>>"
)

# A staged batch: the three columns a search line decodes into.
RAW_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField(USERID, T.StringType(), True),
        T.StructField(UNIX_TIME, T.LongType(), True),
        T.StructField(HOTELRESULTS, HOTELRESULTS_TYPE, True),
    ]
)

# The stored table: the staged columns plus the UTC day, which is also the storage partition.
SEARCH_SCHEMA = T.StructType(RAW_SEARCH_SCHEMA.fields + [T.StructField(DAY, T.StringType(), True)])

# Landed text lines: one row per line of a landing file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Plausible search times in epoch seconds: 2020-01-01 up to, not including, 2030-01-01 UTC.
PLAUSIBLE_FIRST_SECOND = 1577836800
PLAUSIBLE_END_SECOND = 1893456000


def strip_nullability(data_type: T.DataType) -> T.DataType:
    """The same type with every nullable flag set, so shapes compare regardless of nullability."""
    if isinstance(data_type, T.StructType):
        return T.StructType(
            [T.StructField(f.name, strip_nullability(f.dataType), True) for f in data_type.fields]
        )
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(strip_nullability(data_type.elementType), True)
    if isinstance(data_type, T.MapType):
        return T.MapType(
            strip_nullability(data_type.keyType), strip_nullability(data_type.valueType), True
        )
    return data_type


def require_hotelresults(df, column: str = HOTELRESULTS) -> None:
    """Reject a DataFrame whose result column is not the nested search map.

    The check reads only the schema, so bad input fails before any row is scanned.
    """
    if column not in df.columns:
        raise ValueError(f"column {column!r} is missing; expected {HOTELRESULTS_DDL}")
    actual = strip_nullability(df.schema[column].dataType)
    if actual != strip_nullability(HOTELRESULTS_TYPE):
        raise TypeError(
            f"column {column!r} has type {df.schema[column].dataType.simpleString()}; "
            f"expected {HOTELRESULTS_DDL}"
        )
