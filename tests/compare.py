"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row


def normalize(value, float_digits: int = 6):
    """A hashable, engine-neutral form of a result value.

    Structs and maps both become sorted tuples of (name, value); lists become tuples; floats
    are rounded; time-zone-aware timestamps become naive UTC.
    """
    if isinstance(value, Row):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted(((k, normalize(v, float_digits)) for k, v in value.items()),
                            key=lambda kv: repr(kv[0])))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, float_digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "is_integer") and not isinstance(value, (int, float)):
        return round(float(value), float_digits)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both are the same multiset; else a short description of the difference."""
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")


def duckdb_rows(tables_dir: str, sql: str, tables=("search_results", "search_staging", "search_lines")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
