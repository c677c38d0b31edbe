"""Linked documents against a comparison of all pairs, on texts made up for the test."""

import re

import numpy as np
import pytest

from autoledger.llm import similarity


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    least = {r: min(d for (d, _), x in zip(rows, root) if x == r) for r in set(root)}
    return sorted((d, len(s), least[r]) for (d, _), s, r in zip(rows, sets, root))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "é one two three four five", " x y", "word " * 3000]
    shared = " ".join(rng.choice(words, 30))
    for k in range(60):
        base = rng.choice(words, rng.integers(5, 150)).tolist()
        for _ in range(rng.integers(1, 6)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 1 + len(copy) // 25)):
                copy[at] = str(rng.choice(words))
            texts.append(" ".join(copy) + (" " + shared if k % 3 == 0 else ""))
    return [(int(i), t) for i, t in enumerate(rng.permutation(np.array(texts, object)))]


@pytest.mark.parametrize("block_items", [4_000_000, 600])
def test_components(spark, rows, block_items):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, set int, size int").repartition(5)
    found = similarity.link_documents(docs, block_items=block_items)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = expected(rows)
    assert sorted(r.doc_id for r in similarity.one_of_each(docs).collect()) == sorted({c for _, _, c in groups})


def test_repeated_rows_count_once(spark):
    docs = spark.createDataFrame([(3, "a b c", 1), (3, "a b c", 1), (3, "x y", 1), (4, "A b c", 2), (None, "a b c", 3), (5, None, 4), (5, None, 4)], "doc_id long, text string, root int")
    assert sorted((r.doc_id, r.text or "", r.root) for r in similarity.one_of_each(docs).collect()) == [(3, "a b c", 1), (3, "x y", 1), (5, "", 4), (5, "", 4)]


def test_small_sets_and_large_ones_meet_at_any_boundary():
    rng = np.random.default_rng(4)
    for _ in range(2000):
        pool = np.sort(rng.choice(1 << 40, 60, replace=False).astype(np.uint64))
        n = int(rng.integers(4, 50))
        a = pool[:n] if rng.random() < 0.5 else np.sort(rng.permutation(pool)[:n])
        b = np.sort(np.append(rng.permutation(a)[: n - int(rng.integers(0, 1 + n // 5))], np.setdiff1d(pool, a)[: int(rng.integers(0, 3))]))
        common = len(np.intersect1d(a, b))
        if 100 * common < 80 * (len(a) + len(b) - common) or np.array_equal(a, b):
            continue
        filing = similarity.Filing(80, int(rng.integers(0, 60)))
        keys = [dict((least_kind, set(k.tolist())) for least_kind, (k, _) in zip(("pairs" if filing.share * len(s) <= 100 * filing.boundary else "singles", "singles"), filing.keys(s))) for s in (a, b)]
        met = [kind for kind in ("pairs", "singles") if kind in keys[0] and kind in keys[1] and len(keys[0][kind] & keys[1][kind]) >= (1 if kind == "pairs" else max(filing.least_met(len(a)), filing.least_met(len(b))))]
        assert met


def test_repeated_and_empty_rows(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "d"), (5, None)], "doc_id long, text string")
    found = similarity.link_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 1, 0), (0, 1, 3), (3, 1, 3), (3, 1, 3), (5, 0, 5)]
    assert similarity.link_documents(docs.limit(0)).count() == 0


def test_large_clusters_of_unlike_sets_are_taken_apart(spark):
    # Made-up sets: each shares a quarter of its items with the next one; only sets 50 and 51 are alike.
    chain = [(0, i, list(range(15 * i, 15 * i + 20))) for i in range(50)]
    alike = [(0, 50, list(range(750, 770))), (0, 51, list(range(751, 771)))]
    small = [(60, 60, [1, 2]), (60, 61, [3, 4])]
    members = spark.createDataFrame(chain + alike + small, "cluster long, set long, items array<long>")
    apart = similarity._apart(members, 80, 100)
    cluster = {r["set"]: r["cluster"] for r in apart.collect()}
    assert cluster[50] == cluster[51] and cluster[60] == cluster[61] == 60
    assert set(cluster) == {49, 50, 51, 60, 61}  # set 49 still meets set 50; the rest of the chain is gone
