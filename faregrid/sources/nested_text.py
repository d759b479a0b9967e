"""Delimited text form of searches: decoding landed lines and writing tables back as text.

A line is ``userid 01 unix_time 01 hotelresults``, with one control byte per nesting level:

====  ==========================================
byte  separates
====  ==========================================
01    top-level columns
02    hotel entries
03    a hotel id from its value
04    fields of the hotel struct (it has one)
05    advertiser entries
06    an advertiser name from its deals
07    deals
08    a deal's price from its breakfast flag
====  ==========================================

The two characters backslash-N mean NULL at any level and an empty field is an empty map or list.
There is no escape character.

Decoding is a pure column expression over the line, so it runs inside the scan's tasks, in the
JVM, and never fails on bad input: malformed numbers and flags become NULL, entries with a bad
hotel key are dropped, and a repeated key keeps its first entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.arrays import let
from faregrid.schema import (
    ADVERTISERS_TYPE,
    DAY,
    DEALS_TYPE,
    HOTELRESULTS,
    HOTEL_TYPE,
    HOTELRESULTS_TYPE,
    UNIX_TIME,
    USERID,
)

# Separator bytes, outermost first: columns, hotel entries, hotel id / value, struct fields,
# advertiser entries, name / deals, deals, price / flag.
COLUMN_SEP = "\x01"
HOTEL_SEP = "\x02"
HOTEL_KV_SEP = "\x03"
STRUCT_SEP = "\x04"
ADVERTISER_SEP = "\x05"
ADVERTISER_KV_SEP = "\x06"
DEAL_SEP = "\x07"
DEAL_FIELD_SEP = "\x08"
NULL_TOKEN = "\\N"

# A number as the text format accepts it: optional sign, digits, optional dot and digits that
# are cut off. Anything else (padding, exponent, empty) is not a number. Group 1 is the integral
# part; it is empty exactly when the text is not a number.
NUMBER_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]*)?\z"

# Hotel ids have no fraction.
ID_PATTERN = r"^([+-]?[0-9]+)\z"


def parse_integral(text: Column, type_name: str, pattern: str = NUMBER_PATTERN) -> Column:
    """Lenient integer parse: NULL for anything but the accepted shape or a value out of range."""
    integral = F.regexp_extract(text, pattern, 1)
    return F.when(integral != F.lit(""), integral.try_cast(type_name))


def parse_flag(text: Column) -> Column:
    """``true`` or ``false`` in any letter case; anything else is NULL."""
    flags = F.create_map(F.lit("true"), F.lit(True), F.lit("false"), F.lit(False))
    return F.try_element_at(flags, F.lower(text))


def _not_null_token(text: Column) -> Column:
    return F.when(text != F.lit(NULL_TOKEN), text)


def _dedupe_sorted(keyed: Column, key_type: str) -> Column:
    """From entries sorted by (key, idx), keep each key's first entry, back in line order."""
    previous = F.concat(
        F.array(F.lit(None).cast(f"struct<key:{key_type},idx:int,raw:string>")), keyed
    )
    marked = F.zip_with(
        keyed,
        previous,
        lambda cur, prev: F.struct(
            cur["idx"].alias("idx"),
            cur["key"].alias("key"),
            cur["raw"].alias("raw"),
            (prev.isNull() | (prev["key"] != cur["key"])).alias("first"),
        ),
    )
    kept = F.filter(marked, lambda z: z["idx"].isNotNull() & z["first"])
    in_line_order = F.array_sort(
        F.transform(
            kept,
            lambda z: F.struct(z["idx"].alias("idx"), z["key"].alias("key"), z["raw"].alias("raw")),
        )
    )
    return F.transform(
        in_line_order,
        lambda z: F.struct(z["key"].alias("key"), z["idx"].alias("idx"), z["raw"].alias("raw")),
    )


def _entries(text: Column, entry_sep: str, kv_sep: str, key_fn, key_type: str) -> Column:
    """Split a map's text into ``struct<key, idx, raw>`` in line order, one entry per key.

    ``raw`` is the whole entry text; the value is what follows the first ``kv_sep``. Entries
    whose key is NULL are dropped, and a repeated key keeps its first entry. When the keys are
    already distinct (the usual case) the entries are used as split; only a map with a repeated
    key takes the sort-and-compare path, which is O(n log n) in its entries.
    """
    entry_type = f"array<struct<key:{key_type},idx:int,raw:string>>"
    entries = F.transform(
        F.split(text, entry_sep, -1),
        lambda e, i: F.struct(
            key_fn(F.substring_index(e, kv_sep, 1)).alias("key"),
            i.alias("idx"),
            e.alias("raw"),
        ),
    )

    def one_per_key(keyed: Column) -> Column:
        keys = F.transform(keyed, lambda x: x["key"])
        distinct = F.size(F.array_distinct(keys)) == F.size(keyed)
        return F.when(distinct, keyed).otherwise(_dedupe_sorted(F.array_sort(keyed), key_type))

    keyed = F.filter(entries, lambda x: x["key"].isNotNull())
    return let(keyed, one_per_key, entry_type)


def _entry_value(raw: Column, kv_sep: str) -> Column:
    """Text after the first separator, or NULL when the entry has no separator."""
    return F.get(F.split(raw, kv_sep, 2), 1)


def decode_deals(text: Column) -> Column:
    """A deal list: NULL, empty, or deals split on 07 with price and flag split on 08."""
    def deal(d: Column) -> Column:
        def fields(f: Column) -> Column:
            return F.struct(
                parse_integral(F.get(f, 0), "int").alias("eurocents"),
                parse_flag(F.get(f, 1)).alias("breakfast"),
            )

        parsed = let(F.split(d, DEAL_FIELD_SEP, -1), fields, DEALS_TYPE.elementType.simpleString())
        return F.when(d != F.lit(NULL_TOKEN), parsed)

    def deals(t: Column) -> Column:
        return (
            F.when(t.isNull() | (t == F.lit(NULL_TOKEN)), F.lit(None).cast(DEALS_TYPE))
            .when(t == F.lit(""), F.array().cast(DEALS_TYPE))
            .otherwise(F.transform(F.split(t, DEAL_SEP, -1), deal))
        )

    return let(text, deals, DEALS_TYPE.simpleString())


def decode_advertisers(text: Column) -> Column:
    """An advertiser map: names split from deal lists; a NULL-token name drops its entry."""
    def advertisers(t: Column) -> Column:
        entries = _entries(t, ADVERTISER_SEP, ADVERTISER_KV_SEP, _not_null_token, "string")
        as_map = F.map_from_entries(
            F.transform(
                entries,
                lambda e: F.struct(
                    e["key"].alias("key"),
                    decode_deals(_entry_value(e["raw"], ADVERTISER_KV_SEP)).alias("value"),
                ),
            )
        )
        return (
            F.when(t.isNull() | (t == F.lit(NULL_TOKEN)), F.lit(None).cast(ADVERTISERS_TYPE))
            .when(t == F.lit(""), F.create_map().cast(ADVERTISERS_TYPE))
            .otherwise(as_map)
        )

    return let(text, advertisers, ADVERTISERS_TYPE.simpleString())


def decode_hotel(text: Column) -> Column:
    """The one-field hotel struct; NULL for a missing value or the NULL token."""
    def hotel(t: Column) -> Column:
        first_field = F.get(F.split(t, STRUCT_SEP, -1), 0)
        return F.when(
            t.isNotNull() & (t != F.lit(NULL_TOKEN)),
            F.struct(decode_advertisers(first_field).alias("advertisers")),
        )

    return let(text, hotel, HOTEL_TYPE.simpleString())


def decode_hotelresults(text: Column) -> Column:
    """The hotel map: integer hotel ids to hotel structs, bad ids dropped, first key wins."""
    def hotels(t: Column) -> Column:
        entries = _entries(t, HOTEL_SEP, HOTEL_KV_SEP, lambda k: parse_integral(k, "int", ID_PATTERN), "int")
        as_map = F.map_from_entries(
            F.transform(
                entries,
                lambda e: F.struct(
                    e["key"].alias("key"),
                    decode_hotel(_entry_value(e["raw"], HOTEL_KV_SEP)).alias("value"),
                ),
            )
        )
        return (
            F.when(t.isNull() | (t == F.lit(NULL_TOKEN)), F.lit(None).cast(HOTELRESULTS_TYPE))
            .when(t == F.lit(""), F.create_map().cast(HOTELRESULTS_TYPE))
            .otherwise(as_map)
        )

    return let(text, hotels, HOTELRESULTS_TYPE.simpleString())


def decode_key_columns(line: Column) -> list[Column]:
    """``userid`` and ``unix_time`` of a line, without touching its nested part."""
    fields = F.split(line, COLUMN_SEP, -1)
    return [
        _not_null_token(F.get(fields, 0)).alias(USERID),
        parse_integral(F.get(fields, 1), "bigint").alias(UNIX_TIME),
    ]


def decode_line_columns(line: Column) -> list[Column]:
    """The three search columns decoded from a line: ``userid``, ``unix_time``, ``hotelresults``.

    Extra fields are ignored and missing ones are NULL; a blank line gives an empty user id.
    """
    fields = F.split(line, COLUMN_SEP, -1)
    return decode_key_columns(line) + [decode_hotelresults(F.get(fields, 2)).alias(HOTELRESULTS)]


def decode_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode a DataFrame of text lines, keeping ``keep`` columns in front of the search columns."""
    keep = keep if keep is not None else [c for c in lines.columns if c != value_col]
    return lines.select(*keep, *decode_line_columns(F.col(value_col)))


def read_nested_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read delimited text files into typed search rows, one row per line, bad fields as NULL."""
    text = spark.read.text(list(paths))
    return text.select(*decode_line_columns(F.col("value")))


# ---------------------------------------------------------------------------------------------
# Encoding


def _enc_scalar(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NULL_TOKEN))


def _enc_flag(flag: Column) -> Column:
    return F.when(flag.isNull(), F.lit(NULL_TOKEN)).when(flag, F.lit("true")).otherwise(
        F.lit("false")
    )


def _enc_nullable(value: Column, text: Column) -> Column:
    return F.when(value.isNull(), F.lit(NULL_TOKEN)).otherwise(text)


def encode_deals(deals: Column) -> Column:
    deal_text = F.transform(
        deals,
        lambda d: _enc_nullable(
            d, F.concat(_enc_scalar(d["eurocents"]), F.lit(DEAL_FIELD_SEP), _enc_flag(d["breakfast"]))
        ),
    )
    return _enc_nullable(deals, F.array_join(deal_text, DEAL_SEP))


def encode_advertisers(advertisers: Column) -> Column:
    entry_text = F.transform(
        F.map_entries(advertisers),
        lambda e: F.concat(e["key"], F.lit(ADVERTISER_KV_SEP), encode_deals(e["value"])),
    )
    return _enc_nullable(advertisers, F.array_join(entry_text, ADVERTISER_SEP))


def encode_hotelresults(hotelresults: Column) -> Column:
    entry_text = F.transform(
        F.map_entries(hotelresults),
        lambda e: F.concat(
            e["key"].cast("string"),
            F.lit(HOTEL_KV_SEP),
            _enc_nullable(e["value"], encode_advertisers(e["value"]["advertisers"])),
        ),
    )
    return _enc_nullable(hotelresults, F.array_join(entry_text, HOTEL_SEP))


def encode_line(userid: Column, unix_time: Column, hotelresults: Column) -> Column:
    """The text line of one search, in the format :func:`decode_line_columns` reads."""
    return F.concat(
        _enc_scalar(userid),
        F.lit(COLUMN_SEP),
        _enc_scalar(unix_time),
        F.lit(COLUMN_SEP),
        encode_hotelresults(hotelresults),
    )


def encode_searches(searches: DataFrame) -> DataFrame:
    """``date_of_search`` and the encoded ``value`` line of every stored row."""
    return searches.select(
        DAY, encode_line(F.col(USERID), F.col(UNIX_TIME), F.col(HOTELRESULTS)).alias("value")
    )


def write_nested_text(searches: DataFrame, path: str) -> None:
    """Write stored searches as uncompressed text, one folder per day (``date_of_search=...``).

    No shuffle: each task writes the days it holds, so a large day is written by many tasks.
    """
    (
        encode_searches(searches)
        .write.mode("overwrite")
        .option("compression", "none")
        .partitionBy(DAY)
        .text(path)
    )


def read_written_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_nested_text` back as ``date_of_search``, ``value``."""
    return spark.read.schema(f"value string, {DAY} string").text(path).select(DAY, "value")
