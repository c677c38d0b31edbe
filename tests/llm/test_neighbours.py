"""Neighbours against a full search, on random vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoledger.llm import neighbours

ASKING = "vec_id % 10 = 0"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    v = rng.normal(size=(1500, 16)).astype(np.float32)
    v[300:340] = v[300]  # equal vectors
    return v


def test_recall_and_order(spark, vectors):
    docs = spark.createDataFrame([(i, v.tolist(), 5) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in neighbours.nearest(docs, ASKING, trees=20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    assert sorted(found) == list(range(0, 1500, 10))
    hits = 0
    for q, rows in found.items():
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        best = sorted(range(1500), key=lambda i: (far[i], i))[:10]
        rows.sort()
        assert [r for r, _, _ in rows] == list(range(1, 11))
        assert [(s, i) for _, s, i in rows] == sorted((s, i) for _, s, i in rows)
        assert all(math.isclose(s, far[i], abs_tol=1e-12) for _, s, i in rows)
        if 300 <= q < 340:
            assert [i for _, _, i in rows] == best
        hits += len({i for _, _, i in rows} & set(best))
    assert hits >= 0.95 * 10 * len(found)


@pytest.mark.parametrize("spread", [0.01, 0.0001])
def test_recall_in_a_dense_group(spark, spread):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(6000, 16))
    v[:3000] = v[0] + spread * v[:3000]
    docs = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(docs, "vec_id % 50 = 0", trees=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {q: set(np.argsort(((v - v[q]) ** 2).sum(axis=1))[1:11].tolist()) for q in found}
    for group in (range(0, 3000, 50), range(3000, 6000, 50)):
        assert np.mean([len(found[q] & best[q]) for q in group]) >= 9.5


def test_partitions_are_longer_than_a_search(spark, vectors):
    docs = spark.createDataFrame([(i, v.tolist(), True) for i, v in enumerate(vectors.astype(float))], "same long, vector array<double>, asks boolean")
    strings = spark.sparkContext.broadcast(neighbours.Strings(vectors.mean(axis=0), 4, 1))
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = neighbours._climbed(neighbours._trees(docs, strings), strings, 50, 20, 6000)
        sizes = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.countDistinct("asking").alias("n")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert min(sizes) > 5 * 50


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (None, [2.0, 2.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(map(tuple, neighbours.nearest(docs, ASKING).collect()))
    assert found == [(0, 1, 0, 0.0), (0, 1, 0, 0.0), (0, 2, 1, 1.0), (0, 2, 1, 1.0)]
    assert neighbours.nearest(docs.limit(0), ASKING).count() == 0
