"""Leaked passages, whole or edited, in documents made up for the test."""

import numpy as np
import pytest

from autoledger.llm import decontamination

ITEM = "The quick brown fox jumps over the lazy dog while été and the seven wizards box with one another"
OTHER = "Pack my box with five dozen liquor jugs, said the judge, and then measure them all again by noon"


def edited(text, places):
    """The text with a letter changed, dropped and doubled in turn."""
    out = list(text)
    for k, i in enumerate(places):
        out[i] = ("#", "", out[i] * 2)[k % 3]
    return "".join(out)


@pytest.fixture(scope="module")
def tables(spark):
    filler = "and so it went on for a very long while, as such things often do. " * 40
    docs = [(0, None), (1, ""), (2, filler), (3, "é" + filler + ITEM.upper().replace("É", "é") + filler), (4, "x " + edited(ITEM, (9, 50, 71))), (5, ITEM[:45]), (6, edited(ITEM, range(3, 90, 9))), (7, OTHER.replace(" ", "\n") + ITEM), (8, ITEM), (8, ITEM)]
    return spark.createDataFrame([(i, x, 1) for i, x in docs], "doc_id long, text string, item_id int"), spark.createDataFrame([(1, ITEM, "a"), (2, OTHER, "b"), (3, None, "c"), (4, "short", "d")], "item_id long, text string, doc_id string")


@pytest.mark.parametrize("slice_bytes", [1 << 20, 50])
def test_passages(tables, slice_bytes):
    found = decontamination.find_passages(*tables, slice_bytes=slice_bytes).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(3, 1, 0), (4, 1, 3), (7, 1, 0), (7, 2, 0), (8, 1, 0), (8, 1, 0)]
    span = {(r.doc_id, r.item_id): (r.start, r.end) for r in found}
    assert span[4, 1] == (2, 2 + len(edited(ITEM, (9, 50, 71)).encode()))
    assert span[8, 1] == (0, len(ITEM.encode()))


def test_other_documents_stay(tables):
    left = decontamination.without_passages(*tables)
    assert left.columns == tables[0].columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 5, 6]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 10])
def test_short_items_are_found_as_whole_words(spark, slice_bytes):
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, " four\t"), (3, "x" * 29), (4, " \n"), (5, "four")], "item_id long, text string")
    docs = spark.createDataFrame([(0, "Q: who WROTE\nfaust? A"), (1, "fourteen petit-fours"), (2, "four"), (3, "x" * 30), (4, "it was four, é four"), (5, "x" * 29), (6, None), (7, "fo"), (8, "ur")], "doc_id long, text string").coalesce(1)
    found = decontamination.find_passages(docs, items, slice_bytes=slice_bytes).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found) == [
        (0, 1, 3, 19, 0), (2, 2, 0, 4, 0), (2, 5, 0, 4, 0), (4, 2, 7, 11, 0), (4, 2, 16, 20, 0), (4, 5, 7, 11, 0), (4, 5, 16, 20, 0), (5, 3, 0, 29, 0)
    ]
    assert decontamination.without_passages(docs, items, slice_bytes=slice_bytes).count() == 9
    left = {k: sorted(r.doc_id for r in decontamination.without_passages(docs, items, slice_bytes=slice_bytes, shortest=k).collect()) for k in (0, 10)}
    assert left == {0: [1, 3, 6, 7, 8], 10: [1, 2, 3, 4, 6, 7, 8]}


def test_no_benchmark(tables):
    docs, items = tables
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0
    assert decontamination.without_passages(docs, items.limit(0)).count() == docs.count()


def test_alignment_against_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item = "".join(rng.choice(list("abc"), rng.integers(3, 12)))
        text = "".join(rng.choice(list("abc"), rng.integers(3, 20)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        end, cost = decontamination.banded_end(item, text, len(text) + len(item))
        assert cost == min(row) == row[end]
