"""The byte network: gradients by differences, and held-out accuracy on made-up languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoledger.llm import language


def test_gradients():
    rng = np.random.default_rng(0)
    network = language.Network.fresh(["a", "b", "c"], rng)
    network.weights = [w.astype(float) for w in network.weights]
    data, target = rng.integers(97, 100, (7, 4)), rng.integers(0, 3, 4)
    loss = lambda: -np.mean(np.log(network.probabilities(data)[0][:, np.arange(4), target]))
    for w, g in zip(network.weights, network.gradients(data, target)):
        for at in zip(*[rng.integers(97 if n == 256 else 0, 100 if n == 256 else n, 5) for n in w.shape]):
            old = w[at]
            w[at] = old + 1e-2
            up = loss()
            w[at] = old - 1e-2
            assert np.isclose((up - loss()) / 2e-2, g[at], rtol=0.03, atol=2e-5)
            w[at] = old


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(6)
    parts = {"xa": ["tion", "the", "ing", "er"], "xb": ["ung", "sch", "ein", "er"], "xc": ["ció", "ado", "los", "er"]}
    rows = []
    for i in range(600):
        lang = str(rng.choice(list(parts)))
        rows.append((i, " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(rng.integers(3, 200))), lang, 1.5))
    return spark.createDataFrame(rows + [(600, None, "xa", 1.0), (601, "", None, 1.0), (602, "12 !", "xb", 1.0), (None, "ücher", None, 1.0)], "doc_id long, text string, lang string, score double")


def test_held_out_accuracy(docs):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))
    found = language.predict(docs, language.learn(docs, ~held_out, per_language=50))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = found.where(held_out).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows if r.doc_id is not None and r.doc_id < 600]) > 0.97
    rest = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 600").collect()}
    assert rest == {600: ("und", 0.0), 601: ("und", 0.0), 602: ("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn(docs):
    assert language.learn(docs, F.lit(False)) is None
    assert {r.lang_pred for r in language.predict(docs, None).collect()} == {"und"}


def test_language_of_long_texts_only(spark):
    rng = np.random.default_rng(8)
    text = lambda parts, n: " ".join("".join(rng.choice(parts, 2)) for _ in range(n))
    short, long = ["tion", "the", "ing"], ["ung", "sch", "ein"]
    rows = [(i, text(short, 60), "xa") for i in range(40)] + [(i, text(long, 400), "xb") for i in range(40, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(docs, language.learn(docs, F.lit(True), longest=500)).collect()
    assert all(r.lang_pred == r.lang for r in found)
