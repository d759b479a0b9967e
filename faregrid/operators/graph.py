"""Hotels searched together: co-occurrence counts and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.arrays import let
from faregrid.schema import HOTELRESULTS
from faregrid.session import written

PAIR_TYPE = "array<struct<hotel_a:int,hotel_b:int>>"


def row_hotel_pairs(hotelresults: Column) -> Column:
    """Pairs of distinct hotel ids listed by one search, smaller id first.

    The row's keys are sorted once; each key is paired with the keys after it. A search lists a
    bounded page of hotels, so the pairs of one row are bounded by that page, and equal pairs
    from different rows are combined map-side before any shuffle.
    """
    def pairs(keys):
        return F.flatten(F.transform(
            keys,
            lambda a, i: F.transform(
                F.slice(keys, i + 2, F.size(keys)),
                lambda b: F.struct(a.alias("hotel_a"), b.alias("hotel_b")),
            ),
        ))

    return let(F.array_sort(F.map_keys(hotelresults)), pairs, PAIR_TYPE)


def hotel_pair_counts(searches: DataFrame) -> DataFrame:
    """For every unordered pair of distinct hotels, the number of stored rows listing both."""
    pairs = searches.where(F.size(HOTELRESULTS) > 1).select(
        F.inline(row_hotel_pairs(F.col(HOTELRESULTS)))
    )
    return pairs.groupBy("hotel_a", "hotel_b").agg(F.count(F.lit(1)).alias("searches"))


def co_searched_hotel_pairs(searches: DataFrame, min_searches: int = 5) -> DataFrame:
    """Pairs of hotels listed together in at least ``min_searches`` stored rows."""
    return hotel_pair_counts(searches).where(F.col("searches") >= min_searches)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected). Each round gives
    the nodes new random priorities, moves every node onto the first of itself and its neighbours,
    and keeps the edges that still join different nodes. About half of the nodes go in a round,
    however long the paths are, and the rounds end when no edge is left. The moves are then
    followed backwards, from the few last nodes to all. Each round's tables are written to the
    shared folder.
    """
    links = written(_between_different_nodes(edges, "src", "dst"), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        priority = F.xxhash64("dst", F.lit(len(moves)))
        nearest = (
            links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .groupBy("src")
            .agg(F.min_by("dst", priority).alias("first"), F.min(priority).alias("priority"))
        )
        stays = F.xxhash64("src", F.lit(len(moves))) < F.col("priority")
        move = written(
            nearest.select("src", F.when(stays, F.col("src")).otherwise(F.col("first")).alias("to")),
            "moves",
        )
        moves.append(move)
        moved = (
            links.join(move.withColumnRenamed("to", "a"), "src")
            .join(move.select(F.col("src").alias("dst"), F.col("to").alias("b")), "dst")
        )
        links = written(_between_different_nodes(moved, "a", "b"), "links")
    if not moves:
        return nodes.select("id", F.col("id").alias("label"))
    placed = moves.pop()
    while moves:
        later = placed.select(F.col("src").alias("to"), F.col("to").alias("last"))
        placed = moves.pop().join(later, "to", "left").select(
            "src", F.coalesce("last", "to").alias("to")
        )
    placed = written(placed, "placed")
    smallest = placed.groupBy("to").agg(F.min("src").alias("label"))
    labels = placed.join(smallest, "to").select(F.col("src").alias("id"), "label")
    return nodes.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )


def _between_different_nodes(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .distinct()
    )


def hotel_co_search_components(searches: DataFrame, min_searches: int = 3) -> DataFrame:
    """Per hotel, the smallest hotel id of its component in the often-searched-together graph."""
    nodes = (
        searches.select(F.explode(F.map_keys(HOTELRESULTS)).alias("id")).distinct()
    )
    edges = co_searched_hotel_pairs(searches, min_searches).select(
        F.col("hotel_a").alias("src"), F.col("hotel_b").alias("dst")
    )
    labels = connected_components(nodes, edges)
    return labels.select(F.col("id").alias("hotelid"), F.col("label").alias("component"))
