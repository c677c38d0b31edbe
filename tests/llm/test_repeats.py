"""Removed bytes against a direct search, on texts made up for the test."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from autoledger.llm import repeats


def expected(rows, length):
    data = [(t or "").encode() for _, t in rows]
    many = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    out = []
    for (doc, _), x in zip(rows, data):
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - length + 1):
            if many[x[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(x, gone) if not g)
        out.append((doc, len(x), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out)


@pytest.mark.parametrize(("length", "block_bytes", "most_contexts"), [(40, 4 << 20, 2000), (40, 3000, 2000), (40, 3000, 2), (400, 9000, 2000), (8, 700, 3)])
def test_removed_bytes(spark, length, block_bytes, most_contexts):
    rng = np.random.default_rng(length)
    letters = list("abcd é\n")
    some = lambda n: "".join(rng.choice(letters, n))
    passages = [some(int(rng.integers(length // 2, 3 * length))) for _ in range(6)]
    texts = [None, "", "a", "a" * length, "b" * (length + 1), "ab" * length, "na na " * length, passages[0], passages[0]]
    texts += [some(int(rng.integers(0, 12))).join(str(rng.choice(passages)) if rng.random() < 0.6 else some(length) for _ in range(3)) for _ in range(60)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    rows += rows[-2:]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, kept string").repartition(3)
    found = repeats.remove_repeats(docs, length, block_bytes, most_contexts).collect()
    assert sorted((*r[:5], bytes(r.kept)) for r in found) == expected(rows, length)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
