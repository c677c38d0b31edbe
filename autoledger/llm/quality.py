"""Choose documents like a target set by importance resampling.

Two generative models of hashed n-grams are counted: one over labelled good documents, one
over all raw text.  Both count the documents that hold an n-gram, so a name that one document
repeats says nothing against it.  A document's log weight follows from its n-grams' log ratios,
and adding Gumbel noise to it and taking the largest sums draws documents without replacement
in proportion to their weights, in one pass and with no global order.

Ratios count only as evidence against a document, so plain text isn't outdone by text that
repeats a few typical words.  Strong single words (insults, for one) count more than weak
ratios, and both count by their share of the document, so that a weight means the same at
every length.  Words said over and over share one n-gram, whichever they are.  How many
documents are drawn follows from the share of labelled documents, kept out of the counts,
that the weights tell apart.

Labels may be missing for most documents: at most ``labelled`` rows of each kind are used,
chosen by a hash of their id.  A null or empty text has weight 0 and is kept like plain text.
Without labelled good documents nothing can be told apart and everything is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm import textscan

WORD_SLOTS, PAIR_SLOTS = 1 << 20, 1 << 18
_SEGMENT = 1 << 14
_REPEATED = 1  # stands for each pair that only goes on with what was said twice before
_CLEAR, _RARE = 4.0, 0.03  # standard errors and share of the expected count from which a word counts in full
_STRONG, _SCALE = 10, 80  # weight of a strong ratio beside a mild one, and of a mean ratio of 1
_NEUTRAL = 20  # words without evidence that are added to each document, so that a few words don't decide
_STEPS = 64  # histogram steps in one unit of log weight
_LOWEST = -100.0


@dataclass
class Labels:
    """Ids of labelled documents, sorted; ``good`` are for counting, the others for the cut."""

    good: np.ndarray
    held_good: np.ndarray
    held_bad: np.ndarray


def _n_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of words and of word pairs, with each one's row."""
    starts, ends, first = textscan.tokens(data, offsets)
    hashes = textscan.mix(textscan.span_hashes(textscan.prefix_hashes(data), starts, ends))
    rows = textscan.rows_of(first)
    pairs = textscan.windows(hashes, 2)
    for period in (1, 2):
        back = 2 * period
        again = (hashes[back:] == hashes[period:-period]) & (hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back])
        pairs[back - 1 :][again] = _REPEATED
    inside = rows[1:] == rows[:-1]
    return (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), rows, (pairs[inside] % np.uint64(PAIR_SLOTS)).astype(np.int64) + WORD_SLOTS, rows[1:][inside]


def _once(slots: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot once for every row that has it."""
    keys = np.unique(rows * (WORD_SLOTS + PAIR_SLOTS) + slots)
    return keys % (WORD_SLOTS + PAIR_SLOTS), keys // (WORD_SLOTS + PAIR_SLOTS)


def _among(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    return np.isin(ids, known, kind="sort") if len(known) else np.zeros(len(ids), bool)


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column(rows.schema.get_field_index("_id")).fill_null(-1).to_numpy(zero_copy_only=False)


def _count(docs: DataFrame, labels: Labels) -> np.ndarray:
    """How many of all documents and of the good ones have each slot: 2 rows."""
    known = docs.sparkSession.sparkContext.broadcast(labels.good)
    size = WORD_SLOTS + PAIR_SLOTS

    def emit(counts: np.ndarray, parts: list[int]) -> pa.RecordBatch:
        flat = counts.reshape(2, -1, _SEGMENT)[:, parts].transpose(1, 0, 2).reshape(len(parts), -1)
        values = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * 2 * _SEGMENT, flat.ravel())
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), values], ["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            for rows, data, offsets in textscan.blocks(batch, "_text"):
                words, word_rows, pairs, pair_rows = _n_grams(data, offsets)
                good = _among(_ids(rows), known.value)
                for slots, of in (_once(words, word_rows), _once(pairs, pair_rows)):
                    counts[0] += np.bincount(slots, minlength=size)
                    counts[1] += np.bincount(slots[good[of]], minlength=size)
        if counts.any():
            yield emit(counts, list(range(size // _SEGMENT)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            for part, row in zip(batch.column(0).to_pylist(), values):
                sums[part] = sums.get(part, 0) + row
        for part, row in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([row], pa.list_(pa.int64()))], ["part", "counts"])

    schema = "part int, counts array<long>"
    total = np.zeros((2, size))
    sums = docs.select("_id", "_text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    for row in sums.toLocalIterator():  # always the same number of rows, one for each segment
        total[:, row["part"] * _SEGMENT : (row["part"] + 1) * _SEGMENT] = np.reshape(row["counts"], (2, -1))
    known.unpersist()
    return total


def log_ratios(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strong log ratios of words, and mild ones of all n-grams."""
    raw, good = counts
    share = good.sum() / max(raw.sum(), 1)
    mild = np.log((good + 5) / (raw * share + 5))
    frequent = raw[:WORD_SLOTS] > 50
    usual = share
    if frequent.any():  # the median over documents, of which a word has 1000 at most
        shares, weights = good[:WORD_SLOTS][frequent] / raw[:WORD_SLOTS][frequent], np.minimum(raw[:WORD_SLOTS][frequent], 1000)
        order = np.argsort(shares)
        below = np.cumsum(weights[order])
        usual = shares[order][np.searchsorted(below, below[-1] / 2)]
    expected = raw[:WORD_SLOTS] * usual
    strong = np.log((good[:WORD_SLOTS] + 1) / (expected + 1))
    strong[(2 * (np.sqrt(expected) - np.sqrt(good[:WORD_SLOTS])) < _CLEAR) | (good[:WORD_SLOTS] > _RARE * expected)] = 0
    return strong.astype(np.float32), mild.astype(np.float32)


def _log_weights(data: np.ndarray, offsets: np.ndarray, strong: np.ndarray, mild: np.ndarray) -> np.ndarray:
    words, word_rows, pairs, pair_rows = _n_grams(data, offsets)
    n = len(offsets) - 1
    found = np.bincount(word_rows, strong[words], n)
    overall = np.bincount(word_rows, mild[words], n) + np.bincount(pair_rows, mild[pairs], n)
    return _SCALE * (_STRONG * found + np.minimum(overall, 0)) / (np.bincount(word_rows, minlength=n) + _NEUTRAL)


def _noise(ids: np.ndarray, seed: int) -> np.ndarray:
    """Gumbel noise that depends on the id alone, so that a repeated task draws the same."""
    u = (textscan.mix(textscan.mix(ids.astype(np.uint64) + np.uint64(seed))) >> np.uint64(11)).astype(float)
    return -np.log(-np.log((u + 0.5) / 2.0**53))


def _bounded_labels(labels: DataFrame, labelled: int) -> Labels:
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    order = F.xxhash64("doc_id")

    def chosen(which) -> np.ndarray:
        rows = labels.where(which & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long")).orderBy(order).limit(labelled)
        return np.array([r[0] for r in rows.collect()], np.int64)

    found, rejected = chosen(good), chosen(bad)
    cut = len(found) // 5
    return Labels(np.sort(found[cut:]), np.sort(found[:cut]), np.sort(rejected))


def _least_weight(good: np.ndarray, bad: np.ndarray) -> int:
    """The step below which labelled documents are mostly bad; a lost good one counts tenfold."""
    if not good.sum() or not bad.sum():
        return 0
    lost = np.cumsum(good) / good.sum()
    caught = np.cumsum(bad) / bad.sum()
    gain = caught - 10 * np.maximum(lost - 0.005, 0)
    best = int(np.argmax(gain))
    return best + 1 if gain[best] > 0 else 0


def resample(docs: DataFrame, labels: DataFrame, labelled: int = 50_000, temperature: float = 0.25, seed: int = 7) -> DataFrame:
    """The documents drawn, with all their columns, ``log_weight`` and ``draw``, weight plus noise.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    Existing columns named like the new ones are replaced.
    """
    own = [c for c in docs.columns if c not in ("log_weight", "draw")]
    ready = docs.select(F.struct(*[docs[c] for c in own]).alias("_row"), docs["doc_id"].cast("long").alias("_id"), docs["text"].cast("string").alias("_text"))
    known = _bounded_labels(labels, labelled)
    if not len(known.good):
        return docs.select(*own, F.lit(0.0).alias("log_weight"), F.lit(0.0).alias("draw"))
    context = docs.sparkSession.sparkContext
    model = context.broadcast(log_ratios(_count(ready, known)))
    held = context.broadcast((known.held_good, known.held_bad))
    size = int(-_LOWEST * _STEPS) + 1

    def scored(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = _ids(rows)
        weight = _log_weights(data, offsets, *model.value)
        return ids, weight, weight + temperature * _noise(ids, seed)

    def step(values: np.ndarray) -> np.ndarray:
        return ((np.clip(values, _LOWEST, 0) - _LOWEST) * _STEPS).astype(np.int64)

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, size), np.int64)
        for batch in batches:
            for rows, data, offsets in textscan.blocks(batch, "_text"):
                ids, weight, draw = scored(rows, data, offsets)
                chosen = (np.ones(len(ids), bool), np.ones(len(ids), bool), _among(ids, held.value[0]), _among(ids, held.value[1]))
                for k, which in enumerate(chosen):
                    counts[k] += np.bincount(step(draw if k == 1 else weight)[which], minlength=size)
        kind, at = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(kind, pa.int32()), pa.array(at, pa.int32()), pa.array(counts[kind, at])], ["kind", "step", "n"])

    total = np.zeros((4, size), np.int64)
    for r in ready.select("_id", "_text").mapInArrow(histograms, "kind int, step int, n long").groupBy("kind", "step").agg(F.sum("n").alias("n")).collect():  # at most 4 * size rows
        total[r["kind"], r["step"]] = r["n"]
    drawn = int(total[0, _least_weight(total[2], total[3]) :].sum())
    above = np.cumsum(total[1][::-1])[::-1]  # documents from each step on
    least = int(np.flatnonzero(above >= drawn)[-1]) if drawn else size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in textscan.blocks(batch, "_text"):
                _, weight, draw = scored(rows, data, offsets)
                out = pa.RecordBatch.from_arrays([rows.column(0), pa.array(weight, pa.float64()), pa.array(draw, pa.float64())], ["_row", "log_weight", "draw"])
                yield out.filter(pa.array(step(draw) >= least))

    schema = ready.select("_row").withColumns({"log_weight": F.lit(0.0), "draw": F.lit(0.0)}).schema
    return ready.mapInArrow(keep, schema).select("_row.*", "log_weight", "draw")
