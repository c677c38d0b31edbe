"""Removed passages against a direct search, on texts made up for the test."""

import hashlib
import re

import numpy as np
import pytest

from autoledger.llm import phrases


def expected(rows, n):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), words in zip(rows, split):
        for i in range(len(words) - n + 1):
            key = tuple(words[i : i + n])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - n + 1):
            if first[tuple(words[i : i + n])] < doc:
                gone.update(range(i, i + n))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out)


@pytest.mark.parametrize(("n", "block_bytes"), [(13, 2 << 20), (13, 2000), (4, 500)])
def test_removed_words(spark, n, block_bytes):
    rng = np.random.default_rng(n)
    words = [f"w{i}" for i in range(300)] + ["é", "Word", "word", "ß x"]
    passages = [" ".join(rng.choice(words, rng.integers(10, 40))) for _ in range(8)]
    texts = [None, "", " \n ", "one", "na " * 60, "na " * 90, "x" * 5000, passages[0], passages[0]]
    for _ in range(80):
        parts = [" ".join(rng.choice(words, rng.integers(0, 30))) if rng.random() < 0.5 else str(rng.choice(passages)) for _ in range(4)]
        texts.append(str(rng.choice([" ", "\n", " \t"])).join(parts))
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    rows += rows[-3:] + [(5, "another " * 20 + passages[1])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, kept string").repartition(3)
    assert sorted(map(tuple, phrases.remove_repeats(docs, n, block_bytes).collect())) == expected(rows, n)


def test_null_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d e"), (None, "a b c d")], "doc_id long, text string")
    found = phrases.remove_repeats(docs, 4).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in found) == [(0, 4, 4, ""), (0, 4, 4, ""), (7, 5, 0, "a b c d e")]
    assert phrases.remove_repeats(docs.limit(0)).count() == 0
