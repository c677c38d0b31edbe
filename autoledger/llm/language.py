"""Tell the language of texts with a recurrent network over bytes.

A network of gated recurrent units reads stretches of ``_LENGTH`` bytes in both directions and
gives every byte the probability of each language; a document's probabilities are the mean
over all its bytes.  It is trained by backpropagation through time, on stretches of a bounded
number of labelled documents of each language.

A null text and a text without a letter are ``und`` with score 0, as is every text if there is
nothing to learn from.  Only ``text`` is looked at to predict, and repeated rows get the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.llm import textscan

_LENGTH, _UNITS, _BATCH = 64, 8, 2048
UNKNOWN = "und"


@dataclass
class Network:
    """For each direction: input weights by byte, recurrent weights and their bias; then the output's."""

    weights: list[np.ndarray]
    languages: list[str]

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        h, k = _UNITS, len(languages)
        one = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls([one(256, 3 * h), one(h, 3 * h), one(256, 3 * h), one(h, 3 * h), one(2 * h, k), np.zeros(k, np.float32)], languages)

    def _read(self, data: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each byte; data has a row for each step."""
        h = _UNITS
        state = np.zeros((data.shape[1], h), np.float32)
        states = np.empty((*data.shape, h), np.float32)
        for t, row in enumerate(data):
            x = inputs[row]
            own = state @ recurrent
            gates = np.tanh(0.5 * (x[:, : 2 * h] + own[:, : 2 * h])) * 0.5 + 0.5
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h :] + reset * own[:, 2 * h :])
            if kept is not None:
                kept.append((state, update, reset, new, own[:, 2 * h :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def probabilities(self, data: np.ndarray, kept: tuple[list, list] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """For each step and stretch the languages' probabilities, and the states behind them."""
        w = self.weights
        states = np.concatenate([self._read(data, w[0], w[1], kept[0]), self._read(data[::-1], w[2], w[3], kept[1])[::-1]], axis=2)
        scores = np.exp(np.minimum(states @ w[4] + w[5], 30))
        return scores / scores.sum(axis=2, keepdims=True), states

    def gradients(self, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes."""
        kept: tuple[list, list] = ([], [])
        found, states = self.probabilities(data, kept)
        found[:, np.arange(len(target)), target] -= 1
        found /= found.shape[0] * found.shape[1]
        back = found @ self.weights[4].T
        flat = found.reshape(-1, found.shape[2])
        out = [*self._back(data, back[:, :, :_UNITS], self.weights[1], kept[0]), *self._back(data[::-1], back[::-1, :, _UNITS:], self.weights[3], kept[1])]
        return [*out, states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)]

    @staticmethod
    def _back(data: np.ndarray, errors: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        steps = np.empty((*data.shape, 3 * _UNITS), np.float32)
        of_recurrent = np.zeros_like(recurrent)
        error = np.zeros_like(errors[0])
        for t in range(len(data) - 1, -1, -1):
            state, update, reset, new, own = kept[t]
            error = error + errors[t]
            of_new = error * (1 - update) * (1 - new * new)
            of_update = error * (state - new) * update * (1 - update)
            of_reset = of_new * own * reset * (1 - reset)
            steps[t] = np.concatenate([of_update, of_reset, of_new], axis=1)
            through = np.concatenate([of_update, of_reset, of_new * reset], axis=1)
            of_recurrent += state.T @ through
            error = error * update + through @ recurrent.T
        of_inputs = np.zeros((256, 3 * _UNITS), np.float32)
        np.add.at(of_inputs, data.ravel(), steps.reshape(-1, 3 * _UNITS))
        return of_inputs, of_recurrent


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows cut into stretches: a column for each, its row and its number of bytes."""
    many = -(-np.diff(offsets) // _LENGTH)
    row = np.repeat(np.arange(len(many)), many)
    start = offsets[:-1][row] + _LENGTH * (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many))
    size = np.minimum(offsets[1:][row] - start, _LENGTH)
    padded = np.append(data, np.zeros(_LENGTH, np.uint8))
    places = np.arange(_LENGTH)[:, None]
    return np.where(places < size, padded[start + places], np.uint8(0)), row, size


def fit(texts: list[str], languages: list[str], rounds: int = 250, batch: int = 256, seed: int = 1) -> Network:
    """A network trained on texts of known languages, all languages being drawn equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    network = Network.fresh(names, rng)
    encoded = [t.encode() for t in texts]
    data, row, size = stretches(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0] + [len(t) for t in encoded]))
    kind = np.array([names.index(x) for x in languages])[row]
    pools = [p for k in range(len(names)) if len(p := np.flatnonzero((kind == k) & (size > _LENGTH // 4)))] or [np.arange(len(row))]
    means = [[np.zeros_like(w) for w in network.weights] for _ in range(2)]
    for t in range(1, rounds + 1 if len(row) else 1):
        chosen = np.concatenate([rng.choice(p, -(-batch // len(pools))) for p in pools])
        rate = 0.03 * min(1.0, 2 * (1 - t / (rounds + 1)))
        for w, g, m, s in zip(network.weights, network.gradients(data[:, chosen], kind[chosen]), *means):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-8)
    return network


def learn(docs: DataFrame, usable: Column, per_language: int = 300, longest: int = 20_000, seed: int = 1) -> Network | None:
    """A network from at most ``per_language`` documents of each language, chosen by a hash.

    Of a text with more than ``longest`` characters a stretch of that length is learnt from, at a
    place chosen by the same hash.  Prediction reads whole texts.
    """
    texts = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("doc_id", "text")
    spare = F.greatest(F.length("text") - longest, F.lit(0))
    stretch = F.substring("text", (F.pmod("key", spare + 1) + 1).cast("int"), F.lit(longest))
    chosen = texts.select("lang", order.alias("key")).withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(F.col("place") <= per_language)
    rows = texts.withColumn("key", order).join(F.broadcast(chosen.select("key").distinct()), "key", "left_semi").orderBy("key").select("lang", stretch.alias("text")).collect()  # per_language for each language
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], seed=seed) if rows else None


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, its probability; such columns are replaced."""
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if network is None:
        return docs.select(*own, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    text = docs["text"].cast("string")
    ready = docs.select(F.struct(*[docs[c] for c in own]).alias("_row"), F.when(text.rlike(r"\p{L}"), text).alias("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for rows, data, offsets in textscan.blocks(batch, "_text"):
                steps, row, size = stretches(data, offsets)
                total = np.zeros((rows.num_rows, len(names) - 1))
                for at in range(0, len(row), _BATCH):
                    part = slice(at, at + _BATCH)
                    found, _ = shared.value.probabilities(steps[:, part])
                    found *= (np.arange(_LENGTH)[:, None] < size[part])[:, :, None]
                    np.add.at(total, row[part], found.sum(axis=0))
                bytes_ = np.diff(offsets)
                best = np.where(bytes_ > 0, total.argmax(axis=1), -1)
                score = np.minimum(total.max(axis=1) / np.maximum(bytes_, 1), 1.0)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["_row", "lang_pred", "score"])

    schema = ready.select("_row").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return ready.mapInArrow(scan, schema).select("_row.*", "lang_pred", "score")
