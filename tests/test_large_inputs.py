"""Cases that small regular inputs do not show: long paths, old files, other file splits."""

import os
import random
import time
from faregrid.operators.graph import connected_components
from faregrid.session import OUTLIER_DAY, search_day


def labels(spark, path):
    nodes = spark.createDataFrame([(n,) for n in path], "id long")
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    return {r.label for r in connected_components(nodes, edges).collect()}


def test_long_paths_are_one_component(spark):
    assert labels(spark, [0, *range(70, 0, -1)]) == {0}
    shuffled = list(range(3000))
    random.Random(1).shuffle(shuffled)
    assert labels(spark, shuffled) == {0}


def test_impossible_times_share_one_day(spark):
    times = spark.createDataFrame([(1749000000,), (1749000000000,), (1749000000000000,), (None,)], "t long")
    assert [r[0] for r in times.select(search_day(times["t"])).collect()] == [
        "2025-06-04", OUTLIER_DAY, OUTLIER_DAY, None,
    ]
