"""Approximate reports against exact answers, sampling, name variants, graph and models."""

import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from faregrid.operators import flatten, graph
from faregrid.plans import reports


def test_distinct_users_within_five_percent(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        searches = reports.searches(spark, tables)
        exact = {r[0]: r[1] for r in searches.groupBy("date_of_search").agg(F.countDistinct("userid")).collect()}
        est = {r[0]: r[1] for r in reports.approx_distinct_users_per_day(spark, tables).collect()}
        assert set(est) == set(exact)
        assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_hotels_within_five_percent(spark, odd_dir):
    searches = reports.searches(spark, odd_dir)
    pairs = searches.select(F.explode("hotelresults").alias("hotelid", "h")).select(
        "hotelid", F.explode(F.map_keys("h.advertisers")).alias("advertiser")
    )
    exact = {r[0]: r[1] for r in pairs.groupBy("advertiser").agg(F.countDistinct("hotelid")).collect()}
    est = {r[0]: r[1] for r in reports.approx_distinct_hotels_per_advertiser(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_quantiles_within_rank_bound(spark, odd_dir):
    offers = flatten.offers(reports.searches(spark, odd_dir)).where(F.col("eurocents").isNotNull())
    prices = defaultdict(list)
    for r in offers.select("advertiser", "eurocents").collect():
        prices[r[0]].append(r[1])
    for r in reports.approx_price_quantiles(spark, odd_dir).collect():
        values = sorted(prices[r.advertiser])
        n = len(values)
        assert r.priced == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (r.advertiser, q, got)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, data_root):
    tables = f"{data_root}/sf0.1"
    n = reports.searches(spark, tables).count()
    first = reports.sample_searches(spark, tables)
    k = first.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    key = ["userid", "unix_time", "date_of_search"]
    assert Counter(tuple(r) for r in first.select(key).collect()) == Counter(
        tuple(r) for r in reports.sample_searches(spark, tables).select(key).collect()
    )


def _normal(name):
    return unicodedata.normalize("NFKC", name).strip().casefold()


def test_name_variants_match_brute_force(spark, odd_dir):
    entries = reports.searches(spark, odd_dir).select(
        F.explode("hotelresults").alias("h", "v")
    ).select(F.explode("v.advertisers").alias("name", "deals"))
    offers = Counter()
    for r in entries.collect():
        offers[r.name] += len(r.deals) if r.deals is not None else 0
    forms = defaultdict(set)
    for name in offers:
        forms[_normal(name)].add(name)
    expected = {(s, f, offers[s]) for f, names in forms.items() if len(names) > 1 for s in names}
    got = {tuple(r) for r in reports.advertiser_name_variants(spark, odd_dir).collect()}
    assert got == expected and got


def test_components_match_union_find(spark, odd_dir):
    searches = reports.searches(spark, odd_dir)
    rows = [sorted(r[0]) for r in searches.select(F.map_keys("hotelresults")).collect() if r[0]]
    pairs = Counter((a, b) for keys in rows for i, a in enumerate(keys) for b in keys[i + 1:])
    parent = {h: h for keys in rows for h in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for h in parent:
        members[find(h)].append(h)
    expected = {h: min(group) for group in members.values() for h in group}
    got = {r.hotelid: r.component for r in reports.hotel_co_search_components(spark, odd_dir).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    n = 40
    nodes = spark.range(n).select(F.col("id").cast("int").alias("id"))
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src int, dst int")
    got = {r.id: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in range(n)}


def test_breakfast_model_beats_majority_guess(spark, data_root):
    metrics = dict(tuple(r) for r in reports.breakfast_offer_model(spark, f"{data_root}/sf0.01").collect())
    assert metrics["test_offers"] > 0 and metrics["train_offers"] > 0
    assert metrics["test_auc"] > 0.55
    assert metrics["test_accuracy"] >= metrics["majority_accuracy"] - 0.01


def test_price_clusters_cover_every_priced_hotel(spark, small_dir):
    clusters = reports.hotel_price_clusters(spark, small_dir)
    offers = flatten.offers(reports.searches(spark, small_dir)).where(F.col("eurocents").isNotNull())
    hotels = {r[0] for r in offers.select("hotelid").distinct().collect()}
    got = clusters.select("hotelid", "cluster").collect()
    assert {r.hotelid for r in got} == hotels
    assert len(got) == len(hotels)
    assert len({r.cluster for r in got}) > 1
