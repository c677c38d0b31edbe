"""Fingerprints of texts made up for the test, and their likeness against a direct count of terms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoledger.llm import fingerprints


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    weights = 1 / np.arange(1, 3001)
    words = [f"wort{i}é" for i in range(3000)]
    return [[str(w) for w in rng.choice(words, rng.integers(20, 400), p=weights / weights.sum())] + ["everywhere"] for _ in range(400)]


def signed(spark, rows, lexicon):
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    return {r.doc_id: r.f for r in table.select("doc_id", fingerprints.fingerprint(F.col("text"), lexicon).alias("f")).collect()}


def test_only_terms_of_the_band_count(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    lexicon = fingerprints.learn_lexicon(docs, least=0.01)
    text = " ".join(texts[0])
    variants = [text, text.upper() + "!", "Everywhere " + text + " nowhere12345 elsewhere6789", " ".join(reversed(texts[0] * 2)), text + " " + " ".join(texts[1])]
    found = signed(spark, [(i, t, 1) for i, t in enumerate(variants)] + [(10, None, 1), (11, "", 1), (12, " .\n", 1), (13, "everywhere", 1), (14, "nowhere12345", 1)], lexicon)
    assert found[0] and found[0] == found[1] == found[2] == found[3]
    assert found[10] == found[11] == found[12] == []
    assert found[13] and found[14] and found[13] != found[14]
    assert found[4] != found[0]


def test_likeness_follows_common_terms(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    lexicon = fingerprints.learn_lexicon(docs, least=0.0, most=0.99)
    rng = np.random.default_rng(4)
    pairs = [(t, t[: int(len(t) * share)] + texts[int(rng.integers(400))][: int(len(t) * (1 - share))]) for t, share in zip(texts, rng.random(400))]
    table = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs] + [("a b", "a b"), (None, ""), ("a", None)], "a string, b string")
    likeness = fingerprints.likeness(*[fingerprints.fingerprint(F.col(c), lexicon) for c in "ab"])
    found = np.array([r[0] for r in table.select(likeness).collect()])
    terms = [(set(a) - {"everywhere"}, set(b) - {"everywhere"}) for a, b in pairs]
    direct = np.array([len(a & b) / len(a | b) for a, b in terms])
    assert found[-3:].tolist() == [1.0, 1.0, 0.0] and found.min() >= 0 and found.max() <= 1
    assert np.corrcoef(found[:-3], direct)[0, 1] > 0.9
    assert np.abs(found[:-3] - direct).mean() < 0.12


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    lexicon = fingerprints.learn_lexicon(docs)
    assert docs.select(fingerprints.fingerprint(F.col("text"), lexicon)).count() == 0
