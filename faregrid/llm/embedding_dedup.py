"""Near-duplicate embeddings: links by cosine, and the groups that they connect.

Vectors are rotated at random. The signs of rotated coordinates serve twice: some of them are the keys
by which vectors meet, and all of them are a vector's binary code. With a stored correction factor, a
code gives an unbiased estimate of the cosine to another vector and a bound on its error. Only pairs
whose bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.graph import connected_components
from faregrid.session import written

SEED = 42
#: Vectors that share a key by chance, on average. Vectors of one key are compared in parts of this size.
BUCKET, PART = 256, 2048
#: Chance that a pair just at the threshold shares no key. That of closer pairs is far smaller.
MISSED = 1e-5
#: Half-width of the bound, in standard deviations of the estimate.
DEVIATIONS = 6.0


def rotations(size: int, count: int) -> np.ndarray:
    """``count`` random rotations of ``size`` dimensions, side by side."""
    drawn = np.random.default_rng(SEED).normal(size=(count, size, size))
    return np.concatenate([np.linalg.qr(m)[0] for m in drawn], axis=1)


def keys_per_vector(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs in a key, and keys of a vector, so that buckets stay small and pairs meet."""
    signs = max(4, ceil(log2(max(vectors, 1) / BUCKET)))
    meet = (1 - acos(threshold) / pi) ** signs
    return signs, ceil(log(MISSED) / log(1 - meet))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision; large and small components don't overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Codes:
    """Binary codes of unit vectors, with the factor that corrects the estimates made from them."""

    def __init__(self, vectors: np.ndarray):
        self.rotated = (vectors @ rotations(vectors.shape[1], 1)).astype(np.float32)
        signs = self.rotated > 0
        self.packed = np.packbits(signs, axis=1)
        self.factor = np.where(signs, self.rotated, -self.rotated).sum(axis=1) / np.sqrt(vectors.shape[1])

    def may_reach(self, rows: slice, others: "Codes", threshold: float) -> np.ndarray:
        """Which cosines between ``rows`` and the coded ``others`` can be ``threshold`` or more."""
        size = self.rotated.shape[1]
        signs = np.unpackbits(others.packed, axis=1, count=size).astype(np.float32) * 2 - 1
        estimate = self.rotated[rows] @ signs.T / np.sqrt(size) / others.factor
        off_code = np.sqrt(np.maximum(1 - others.factor**2, 0)) / others.factor
        deviation = off_code * np.sqrt(1 - threshold**2) / np.sqrt(max(size - 1, 1))
        widest = off_code * np.sqrt(1 - threshold**2)  # no estimate is farther off than this
        return estimate >= threshold - np.minimum(DEVIATIONS * deviation, widest) - 1e-5


def links_between(a: dict, b: dict | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights linked to each vector by pairs that have no earlier key in common, and group labels.

    ``a`` and ``b`` hold ``vectors``, ``keys``, ``weight`` and ``table``; without ``b``, pairs within
    ``a`` are taken. Labels are positions in ``a`` followed by ``b``.
    """
    other = b or a
    codes, other_codes = Codes(a["vectors"]), Codes(other["vectors"]) if b else None
    here, offset = len(a["vectors"]), len(a["vectors"]) if b else 0
    weight, label = np.zeros(here + (len(b["vectors"]) if b else 0), dtype=np.int64), np.arange(here + (len(b["vectors"]) if b else 0))
    for start in range(0, here, 256):
        rows = slice(start, min(start + 256, here))
        maybe = codes.may_reach(rows, other_codes or codes, threshold)
        if b is None:
            maybe &= np.arange(here)[None, :] > np.arange(rows.start, rows.stop)[:, None]
        for table in range(a["table"]):
            if maybe.any():
                maybe &= a["keys"][rows, table][:, None] != other["keys"][:, table][None, :]
        at, to = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if not len(at):
            continue
        exact = a["vectors"][rows][at] @ other["vectors"][to].T >= threshold
        exact &= maybe[np.ix_(at, to)]
        weight[start + at] += exact @ other["weight"][to]
        weight[offset + to] += a["weight"][rows][at] @ exact
        for row, linked in zip(start + at, exact):
            groups = np.unique(label[np.append(offset + to[linked], row)])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    return weight, label


def vector_links(distinct: DataFrame, size: int, largest: int, threshold: float) -> DataFrame:
    """``id``, ``linked`` (weight of new links) and ``first`` (a vector of the same group) per comparison.

    ``distinct`` has ``id``, ``label``, ``vector`` and ``weight``; ``largest`` is the number of vectors
    of the most frequent label.
    """
    signs, tables = keys_per_vector(largest, threshold)
    turn = rotations(size, ceil(signs * tables / size))[:, :signs * tables]
    powers = 1 << np.arange(signs, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def keys(vectors):
        import pandas as pd

        ahead = unit(np.stack(vectors.to_numpy()).astype(np.float64)) @ turn > 0
        return pd.Series(list(ahead.reshape(len(ahead), tables, signs) @ powers))

    keyed = written(distinct.withColumn("keys", keys.asNondeterministic()("vector")), "vector-keys")
    bucket = ["label", "table", "key"]
    large = written(
        keyed.select("label", F.posexplode("keys").alias("table", "key"))
        .groupBy(*bucket).agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > PART)
        .select(*bucket, F.ceil(F.col("members") / PART).cast("int").alias("parts")),
        "large-buckets",
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    meetings = (
        keyed.select("*", F.posexplode("keys").alias("table", "key"))
        .join(large, bucket, "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            *bucket, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own",
            "id", "vector", "weight", "keys",
        )
    )
    block = [*bucket, "a", "b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, len(block)):
            if len(rows) < 2:
                continue
            column = {name: rows.column(name) for name in ("own", "id", "vector", "weight", "keys")}
            own = column["own"].to_numpy()
            table, a, b = (rows.column(n)[0].as_py() for n in ("table", "a", "b"))
            flat = {n: column[n].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) for n in ("vector", "keys")}
            vectors, ids, weight = unit(flat["vector"].astype(np.float64)), column["id"].to_numpy(), column["weight"].to_numpy()
            sides = [
                {"vectors": vectors[m], "keys": flat["keys"][m], "weight": weight[m], "table": table}
                for m in ([own == a, own == b] if a != b else [own == a])
            ]
            order = np.concatenate([np.flatnonzero(own == a), np.flatnonzero(own == b)] if a != b else [np.flatnonzero(own == a)])
            if not all(len(s["vectors"]) for s in sides):
                continue
            linked, label = links_between(sides[0], sides[1] if a != b else None, threshold)
            some = np.flatnonzero(linked)
            ids = ids[order]
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(linked[some]), pa.array(ids[label[some]])], ["id", "linked", "first"]
                )

    return (
        meetings.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), *block)
        .sortWithinPartitions(*block)
        .mapInArrow(compare, "id long, linked long, first long")
    )


def blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal first ``keys`` columns, which come one after the other, as one table each."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changes = np.zeros(len(batch) - 1, dtype=bool)
        for column in columns:
            changes |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(column[start] for column in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            last = key
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length are linked if their cosine is ``threshold`` or more. ``n_links``
    counts the other rows linked to a row, ``component_id`` is the smallest id that links reach, and
    ``kept`` tells whether that is the row's own. A row links with nothing if its label is null, or its
    vector is null, empty, zero or holds a component that is null or not finite. Equal vectors are
    compared once; rows with one id are each judged by their vector. No other column is read.
    """
    values = F.col(vector_col)
    usable = (
        F.col(label_col).isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), values.alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    distinct = written(
        rows.where("usable").groupBy("label", "vector")
        .agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("smallest"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    sizes = (
        distinct.groupBy(F.size("vector").alias("size"), "label").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("size").agg(F.max("n").alias("largest")).collect()
    )
    links = None
    for size, largest in sizes:
        found = vector_links(distinct.where(F.size("vector") == size), size, largest, threshold)
        links = found if links is None else links.unionByName(found)
    alone = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    if links is None:
        return alone.withColumn("kept", F.col("vec_id").isNotNull())
    links = written(links, "vector-links")
    groups = connected_components(
        distinct.select("id"), links.select(F.col("id").alias("src"), F.col("first").alias("dst"))
    )
    judged = (
        distinct.join(links.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left")
        .join(groups.withColumnRenamed("label", "group"), "id")
    )
    judged = written(judged.drop("id"), "judged-vectors")
    smallest = judged.groupBy("group").agg(F.min("smallest").alias("component_id"))
    named = judged.join(smallest, "group").select(
        "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    linked = rows.where("usable").join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
