"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a long string of bits, the sides of random planes through the
centre on which it lies, and keeps the strings in order.  In this order the neighbours of a
string are those with the longest common prefix, so a search goes straight to its own place
and climbs from there to ever shorter prefixes.  All trees are climbed together, each by the
same number of steps, ``least_steps`` or the number of vectors to the power ``growth``.
The trees hold coarse copies of the vectors; those nearest by them are measured exactly.

Vectors that lie close together get the same string.  Where more of them tie than a search
climbs over, the string goes on with planes through their own centre, as often as needed, and
the coarse copies are taken from that centre, so that they tell close vectors apart as well.

Vectors that are null, zero or of unusual length, and vectors with a null or non-finite
component take no part.  Equal vectors are indexed once, with their smallest ids.  Only
``vec_id`` and ``embedding`` are read; rows without an id take no part either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.operators.keys import ensure_checkpoint_dir

_BITS = 32


def _valid(vectors: DataFrame) -> DataFrame:
    """vec_id, vector and ``same``, a number that equal vectors share."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"))
    found = found.where(F.col("vec_id").isNotNull() & F.forall("vector", usable) & F.exists("vector", lambda x: x != 0))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (usual["n"] if usual else 0)).withColumn("same", F.xxhash64("vector"))


class Strings:
    """Gives vectors their strings; node 0 is the whole table, each further one a group that tied."""

    def __init__(self, centre: np.ndarray, trees: int, seed: int) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(len(centre), trees * _BITS)).astype(np.float32)
        self.centres = centre[None]
        self.trees = trees
        self.levels: list[list[tuple[np.ndarray, np.ndarray]]] = []  # for each tree the groups' sorted keys and their nodes

    def lengthen(self, groups: list[tuple[int, int, int]]) -> None:
        """Add a level for groups of tree, node and bits; their centres are still to be set."""
        nodes = np.arange(len(groups)) + len(self.centres)
        tree, node, bits = np.array(groups, np.int64).T
        keys = node << _BITS | bits
        order = np.argsort(keys)
        self.levels.append([(keys[at], nodes[at]) for at in (order[tree[order] == t] for t in range(self.trees))])
        self.centres = np.concatenate([self.centres, np.zeros((len(groups), self.centres.shape[1]))])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By vector and tree: the string, ``_BITS`` in each number, and the last node."""
        weights = 1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64)
        bits = np.zeros((len(vectors), self.trees, len(self.levels) + 1), np.int64)
        node = np.zeros((len(vectors), self.trees), np.int64)
        sides = (vectors - self.centres[0]).astype(np.float32) @ self.planes > 0
        bits[:, :, 0] = sides.reshape(len(vectors), self.trees, _BITS) @ weights
        for level, groups in enumerate(self.levels):
            for t, (keys, nodes) in enumerate(groups):
                if len(keys):
                    own = node[:, t] << _BITS | bits[:, t, level]
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    tied = np.flatnonzero(keys[at] == own)
                    node[tied, t] = nodes[at[tied]]
                    sides = (vectors[tied] - self.centres[node[tied, t]]).astype(np.float32) @ self.planes[:, t * _BITS : (t + 1) * _BITS] > 0
                    bits[tied, t, level + 1] = sides @ weights
        return bits, node


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of same, vector and asks, with their vectors as one array."""
    for batch in batches:
        for rows in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
            yield rows, rows.column(1).flatten().to_numpy().reshape(rows.num_rows, -1)


def _strings(distinct: DataFrame, centre: np.ndarray, trees: int, seed: int, most: int) -> Strings:
    """Strings so long that no more than ``most`` vectors tie, unless no plane parts them."""
    strings = Strings(centre, trees, seed)
    sizes = {0: float("inf")}
    first = 0  # of the last level's nodes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors in _blocks(batches):
            bits, node = strings.place(vectors)
            for t in range(trees):
                new = node[:, t] >= first
                keys, n = np.unique(node[new, t] << _BITS | bits[new, t, -1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), t, np.int32)), pa.array(keys), pa.array(n)], ["tree", "key", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(strings.centres) - first, len(centre)))
        for _, vectors in _blocks(batches):
            _, node = strings.place(vectors)
            for t in range(trees):
                new = np.flatnonzero(node[:, t] >= first)
                np.add.at(sums, node[new, t] - first, vectors[new])
        node, pos = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(pos), pa.array(sums[node, pos])], ["node", "pos", "total"])

    rows = distinct.select("same", "vector", "asks")
    while True:
        tied = rows.mapInArrow(count, "tree int, key long, n long").groupBy("tree", "key").agg(F.sum("n").alias("n")).where(F.col("n") > most).collect()  # at most trees * vectors / most rows
        tied = [r for r in tied if r["n"] < sizes[r["key"] >> _BITS]]
        if not tied:
            return strings
        first = len(strings.centres)
        strings.lengthen([(r["tree"], r["key"] >> _BITS, r["key"] & (1 << _BITS) - 1) for r in tied])
        sizes = {first + i: r["n"] for i, r in enumerate(tied)}
        found = rows.mapInArrow(add, "node long, pos long, total double").groupBy("node", "pos").agg(F.sum("total").alias("total")).toArrow()  # a row for each group and dimension
        node, pos, total = (found.column(c).to_numpy() for c in ("node", "pos", "total"))
        strings.centres[first + node, pos] = total / np.array([r["n"] for r in tied])[node]


def _trees(distinct: DataFrame, strings: Broadcast) -> DataFrame:
    """A row for each vector and tree: bits, coarse vector from its node's centre with its scale, and whether it asks."""

    def coarse(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scale = np.maximum(np.abs(vectors).max(axis=1) / 127, 1e-300)
        return scale, np.array([c.tobytes() for c in np.round(vectors / scale[:, None]).astype(np.int8)], object)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = strings.value.centres
        for rows, vectors in _blocks(batches):
            bits, node = strings.value.place(vectors)
            usual = coarse(vectors - centres[0])
            for t in range(strings.value.trees):
                scale, codes = (x.copy() for x in usual)
                deep = np.flatnonzero(node[:, t])
                if len(deep):
                    scale[deep], codes[deep] = coarse(vectors[deep] - centres[node[deep, t]])
                string = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * bits.shape[2], bits[:, t].ravel())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(vectors), t, np.int32)), string, rows.column(0), pa.array(node[:, t]), pa.array(scale), pa.array(codes, pa.binary()), rows.column(2)], ["tree", "bits", "same", "node", "scale", "coarse", "asks"])

    return distinct.select("same", "vector", "asks").mapInArrow(scan, "tree int, bits array<long>, same long, node long, scale double, coarse binary, asks boolean")


def _climbed(forest: DataFrame, strings: Broadcast, steps: int, keep: int, rows: int) -> DataFrame:
    """The ``keep`` nearest by coarse distance within ``steps`` places of each asking vector.

    A search ends at the edge of its partition, so the forest's ``rows`` are dealt into
    partitions that are many searches long, whatever the session's settings.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        tree, same, node, scale, asks = (table.column(c).to_numpy() for c in ("tree", "same", "node", "scale", "asks"))
        centres = strings.value.centres
        coarse = np.frombuffer(b"".join(table.column("coarse").to_pylist()), np.int8).reshape(len(tree), -1)
        first, last = np.searchsorted(tree, tree), np.searchsorted(tree, tree, "right")
        for part in np.array_split(np.flatnonzero(asks), 1 + asks.sum() // 1000):
            found = []
            for i in part.tolist():
                low, high = max(first[i], i - steps), min(last[i], i + steps + 1)
                near = coarse[low:high] * scale[low:high, None].astype(np.float32)
                near -= coarse[i] * np.float32(scale[i])
                other = np.flatnonzero(node[low:high] != node[i])
                near[other] += centres[node[low:high][other]] - centres[node[i]]
                far = np.einsum("ij,ij->i", near, near)
                far[i - low] = np.inf
                best = np.argpartition(far, keep)[:keep] if len(far) > keep else np.arange(len(far))
                best = best[best != i - low]
                found.append((np.full(len(best), same[i]), same[low + best], far[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["asking", "same", "coarse"])

    ordered = forest.repartitionByRange(max(1, rows // (20 * steps)), "tree", "bits", "same").sortWithinPartitions("tree", "bits", "same")
    return ordered.mapInArrow(search, "asking long, same long, coarse float")


def nearest(vectors: DataFrame, asking: str, k: int = 10, trees: int = 40, least_steps: int = 50, growth: float = 0.6, seed: int = 3) -> DataFrame:
    """query_id, rank from 1, vec_id and score: the ``k`` nearest rows of each row for which ``asking`` holds.

    ``asking`` is a SQL condition on vec_id.  Score is the Euclidean distance in double precision;
    ties go to the smaller vec_id.  A row is not its own neighbour, but an equal row is.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    valid = _valid(vectors)
    distinct = valid.groupBy("same").agg(F.any_value("vector").alias("vector"), F.max(F.expr(asking)).alias("asks")).checkpoint()
    n = distinct.count()
    means = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos").collect()  # a row for each dimension
    steps = max(least_steps, int(n**growth))
    strings = vectors.sparkSession.sparkContext.broadcast(_strings(distinct, np.array([r["mean"] for r in means]), trees, seed, steps))
    met = _climbed(_trees(distinct, strings), strings, steps, 2 * k, n * trees).groupBy("asking", "same").agg(F.min("coarse").alias("coarse"))
    close = met.withColumn("place", F.row_number().over(Window.partitionBy("asking").orderBy("coarse", "same"))).where(F.col("place") <= 3 * k).select("asking", "same")
    square = lambda a, b: (a - b) * (a - b)
    measured = (
        close.join(distinct.select("same", "vector"), "same")
        .join(distinct.select(F.col("same").alias("asking"), F.col("vector").alias("own")), "asking")
        .select("asking", "same", F.sqrt(F.aggregate(F.zip_with("vector", "own", square), F.lit(0.0), lambda so_far, x: so_far + x)).alias("score"))
        .union(distinct.where("asks").select("same", "same", F.lit(0.0)))
    )
    smallest = valid.select("same", "vec_id", F.row_number().over(Window.partitionBy("same").orderBy("vec_id")).alias("place")).where(F.col("place") <= k + 1)
    order = Window.partitionBy("asking").orderBy("score", "vec_id")
    answers = measured.join(smallest.select("same", "vec_id"), "same").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    queries = valid.where(asking).groupBy("same", F.col("vec_id").alias("query_id")).agg(F.count("*").cast("int").alias("copies"))
    told = queries.join(answers.select(F.col("asking").alias("same"), "vec_id", "score", "place"), "same")
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == 0)
    by_query = Window.partitionBy("same", "query_id")
    told = told.withColumn("own_place", F.min(F.when(own, F.col("place"))).over(by_query)).where("own_place is null or place <> own_place")
    ranked = told.withColumn("rank", F.row_number().over(by_query.orderBy("place"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
