"""Runs found against a direct search, on texts made up for the test."""

import re

import numpy as np
import pytest

from autoledger.llm import periods


def runs_of(words):
    """Every run, by trying each period from each word."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(12, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed(words, runs):
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_all_runs_of_random_words(letters):
    rng = np.random.default_rng(letters)
    for trial in range(400):
        texts = []
        for _ in range(3):
            parts = [rng.integers(0, letters, rng.integers(0, 9)).tolist() * int(rng.integers(1, 6)) for _ in range(rng.integers(0, 6))]
            texts.append(sum(parts, []) * int(rng.integers(1, 4)))
        rows = np.repeat(np.arange(3), [len(t) for t in texts])
        start, end, period = periods.find_runs(np.array(sum(texts, []), np.int64), rows)
        first = np.searchsorted(rows, np.arange(4))
        for r, words in enumerate(texts):
            own = (start >= first[r]) & (start < first[r + 1])
            assert list(zip((start - first[r])[own].tolist(), (end - start)[own].tolist(), period[own].tolist())) == runs_of(words), (trial, words)


def test_texts(spark):
    cycle = " ".join(f"w{i}" for i in range(900))
    texts = [None, "", " \n ", "one", "na " * 11, "na " * 12, "na " * 30_000, f"{cycle} {cycle}\t{cycle} w0", "é ß\n" * 9 + "x", "a b c a b d " * 7 + "a b c", "A a " * 4 + "a A " * 4]
    rows = [(i if i else None, t) for i, t in enumerate(texts)] + [(5, texts[5])] * 2
    docs = spark.createDataFrame([(i, t, 1, [2]) for i, t in rows], "doc_id int, text string, runs int, words array<int>").repartition(3)
    found = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periods.collapse_runs(docs).collect()), key=str)
    expected = []
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_of(words)
        expected.append((i, len(words), runs, collapsed(words, runs)))
    assert found == sorted(expected, key=str)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
