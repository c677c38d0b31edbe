"""Resampling on texts made up for the test: plain words, insults and junk."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoledger.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(["ta", "ri", "mo", "ne", "su"], rng.integers(1, 4))) for _ in range(300)]

    def text(kind):
        words = rng.choice(plain, 80).tolist()
        if kind == 1:
            words[5::20] = ["nitwit"] * len(words[5::20])
        return " ".join(w.upper() + "!!" if kind == 2 else w for w in words)

    rows = [(i, text(k), int(k)) for i, k in enumerate(rng.choice(3, 3000, p=[0.7, 0.15, 0.15]))] + [(3000, None, 0), (3001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, draw int")
    labels = docs.where("doc_id % 2 = 0 and text is not null").select("doc_id", (F.col("draw") != 2).cast("int").alias("quality"), (F.col("draw") == 1).cast("int").alias("toxic"))
    return docs.withColumn("kind", F.col("draw")), labels


def test_unlabelled_documents_are_told_apart(tables):
    kept = quality.resample(*tables)
    assert kept.columns == ["doc_id", "text", "kind", "log_weight", "draw"]
    total = {r.kind: r["count"] for r in tables[0].where("doc_id % 2 = 1").groupBy("kind").count().collect()}
    found = {r.kind: r["count"] for r in kept.where("doc_id % 2 = 1").groupBy("kind").count().collect()}
    assert found[0] > 0.97 * total[0]
    assert found.get(1, 0) < 0.1 * total[1] and found.get(2, 0) < 0.1 * total[2]
    assert kept.where("text is null or text = ''").count() == 2


def test_without_labels_or_documents(tables):
    docs, labels = tables
    assert quality.resample(docs, labels.limit(0)).count() == docs.count()
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_length_and_own_names_do_not_count(tables, spark):
    """Texts made up for the test: all hold a few rare words, and a very long one holds most of them."""
    docs, labels = tables
    rng = np.random.default_rng(9)
    rare = [f"rare{i}" for i in range(2000)]
    rows = [(r.doc_id, " ".join([r.text, *rng.choice(rare, 10)]), r.kind) for r in docs.where("doc_id < 3000").orderBy("doc_id").collect()]
    plain = " ".join(r[1] for r in rows if r[2] == 0 and r[0] % 2)
    words = [w for w in plain.split() if not w.startswith("rare")]
    long = " ".join(rng.permutation(words[:20_000] + rare).tolist())
    named = " ".join(rng.permutation(words[:300] + ["zebulon"] * 20).tolist())
    more = spark.createDataFrame([*rows, (5001, long, 0), (5003, named, 0)], "doc_id long, text string, kind int")
    kept = quality.resample(more, labels)
    assert {r.doc_id for r in kept.where("doc_id > 5000").collect()} == {5001, 5003}
    assert kept.where("doc_id % 2 = 1 and kind > 0").count() < 0.1 * more.where("doc_id % 2 = 1 and kind > 0").count()
