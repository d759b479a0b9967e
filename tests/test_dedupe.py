"""Exact-duplicate removal against a brute-force grouping of the rows in Python."""

# Searches built here are made up for the test.

from collections import Counter

from pyspark.sql import functions as F

from compare import normalize
from faregrid.operators.quality import dedupe_searches
from faregrid.plans import reports
from fixtures import to_nested
from faregrid.schema import SEARCH_SCHEMA


def _classes(rows):
    return Counter(
        (r.userid, r.unix_time, r.date_of_search, normalize(r.hotelresults)) for r in rows
    )


def test_dedupe_matches_brute_force(spark, odd_dir):
    stored = reports.searches(spark, odd_dir)
    got = _classes(reports.dedupe_searches(spark, odd_dir).collect())
    expected = _classes(stored.collect())
    assert set(got) == set(expected)
    assert all(n == 1 for n in got.values())
    assert sum(expected.values()) > len(expected)


def test_dedupe_ignores_entry_order_and_keeps_null_apart_from_empty(spark):
    rows = [
        ("u", 1, {1: {"a": [(5, True)], "b": []}, 2: None}, "d"),
        ("u", 1, {2: None, 1: {"b": [], "a": [(5, True)]}}, "d"),
        ("u", 1, {1: {"a": [(5, True)], "b": None}, 2: None}, "d"),
        ("u", 1, {}, "d"),
        ("u", 1, None, "d"),
        ("u", 1, None, "d"),
        ("u", 2, None, "d"),
    ]
    df = spark.createDataFrame([(u, t, to_nested(h), d) for u, t, h, d in rows], SEARCH_SCHEMA)
    out = dedupe_searches(df)
    assert out.count() == 5
    maps = [r.hotelresults for r in out.where(F.col("unix_time") == 1).collect()]
    assert sum(m is None for m in maps) == 1
    assert sum(m == {} for m in maps) == 1


def test_rows_without_a_copy_are_not_shuffled(spark, small_dir):
    plan = reports.dedupe_searches(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the rows that share a hash
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
