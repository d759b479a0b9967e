"""Price history, price levels, moved text tables and shared copies, against plain versions."""

import hashlib
import hmac
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff
from faregrid.operators.flatten import flatten_offers
from faregrid.operators.price_levels import advertiser_price_levels
from faregrid.operators.quality import canonical_result
from faregrid.plans import migration, reports, sharing
from faregrid.session import fresh_dir
from faregrid.sources.nested_text import decode_lines, read_written_text, write_nested_text


def plain_history(offers):
    """``offers``: (advertiser, hotel, time, price) with a price."""
    seen = defaultdict(dict)
    for advertiser, hotel, at, price in offers:
        times = seen[advertiser, hotel]
        times[at] = min(price, times.get(at, price))
    for pair, times in seen.items():
        runs = []
        for at in sorted(times):
            if runs and runs[-1][2] == times[at]:
                runs[-1][1] = at
            else:
                runs.append([at, at, times[at]])
        for run, later in zip(runs, [*runs[1:], [None]]):
            yield (*pair, *run, later[0])


def plain_levels(offers):
    """Least squares over a full matrix, and groups by following links."""
    offers = [(a, (h, b), np.log(p)) for h, a, p, b in offers if p is not None and p > 0 and b is not None]
    names, products = sorted({o[0] for o in offers}), sorted({o[1] for o in offers})
    group = {a: a for a in names}
    sellers = defaultdict(set)
    for a, p, _ in offers:
        sellers[p].add(a)
    for _ in names:
        for linked in sellers.values():
            first = min(group[a] for a in linked)
            group.update({a: first for a in linked})
    matrix = np.zeros((len(offers), len(names) + len(products)))
    column = {name: i for i, name in enumerate([*names, *products])}
    for row, (a, p, _) in enumerate(offers):
        matrix[row, column[a]] = matrix[row, column[p]] = 1
    found = np.linalg.lstsq(matrix, np.array([o[2] for o in offers]), rcond=None)[0]
    for name in names:
        average = np.mean([found[column[a]] for a, _, _ in offers if group[a] == group[name]])
        yield name, sum(a == name for a, _, _ in offers), float(np.exp(found[column[name]] - average)), group[name]


OFFERS = "hotelid int, advertiser string, eurocents int, breakfast boolean"


def test_price_levels_equal_least_squares(spark):
    rng = np.random.default_rng(1)
    made_up = [(int(rng.integers(6)) + 10 * g, f"{'ab'[g]}{rng.integers(5)}", int(rng.integers(50, 900)), bool(rng.integers(2)))
               for g in (0, 1) for _ in range(60)]
    made_up += [(99, "alone", 500, True), (99, "alone", 700, True), (1, "a0", 0, True), (1, "b0", 5, None), (1, "b0", None, True)]
    chain = [(h, f"n{h + side:02d}", 100 + 7 * h * side, True) for h in range(12) for side in (0, 1)]
    for rows in (made_up, chain):
        got = advertiser_price_levels(spark.createDataFrame(rows, OFFERS)).collect()
        assert diff(got, list(plain_levels(rows))) == ""
    assert advertiser_price_levels(spark.createDataFrame([], OFFERS)).collect() == []


def comparable(rows):
    return rows.select("userid", "unix_time", "date_of_search", canonical_result(F.col("hotelresults"))).collect()


def test_migration_notices_changed_rows(spark, small_dir):
    stored = reports.searches(spark, small_dir)
    migration.require_equal_days(stored.repartition(3), stored)
    day = stored.agg(F.min("date_of_search")).first()[0]
    emptied = F.when(F.col("date_of_search") != day, F.col("hotelresults"))
    for changed in (stored.where(F.col("date_of_search") != day), stored.withColumn("hotelresults", emptied)):
        with pytest.raises(ValueError, match=f"on {day}$"):
            migration.require_equal_days(changed, stored)


def test_shared_copy_has_keyed_tokens_and_all_else_unchanged(spark, odd_dir):
    stored, key, out = reports.searches(spark, odd_dir), b"made up for this test", fresh_dir(spark, "shared")
    sharing.share_searches(stored, out, key)
    cols = ["unix_time", "date_of_search", canonical_result(F.col("hotelresults"))]
    expected = [
        (hmac.new(key, r[0].encode(), hashlib.sha256).hexdigest(), *r[1:]) for r in stored.select("userid", *cols).collect()
    ]
    assert diff(sharing.read_shared_searches(spark, out).select("user_token", *cols).collect(), expected) == ""
    tokens = spark.createDataFrame([("",), (None,), ("u",), ("U",)], "u string").select(sharing.user_token(F.col("u"), key))
    assert len({r[0] for r in tokens.collect()} - {None}) == 4
    with pytest.raises(ValueError, match="at least 16 bytes"):
        sharing.share_searches(stored, out, b"short")
