"""Find passages of benchmark items in documents, allowing for a few edits.

By the q-gram lemma, a stretch of text within ``e`` edits of an item still shares all but a
few of the item's q-grams with it, and at nearly the same distance from its start.  So each
document's q-grams are looked up among the benchmark's, hits are counted in overlapping bands
of diagonals (place in the document less place in the item), and only bands with enough hits
are aligned, within the band.  Documents are read once for each slice of the benchmark; a
slice has a bounded size, so that a benchmark of any size can be searched.

Items of fewer than ``SHORT`` bytes have too few q-grams for that and are searched unedited, as whole
words.  Plain text holds such items by chance, so they remove a document only if the caller says so.

Letter case and the kind of white space don't count, nor does white space around an item.  Null and
blank texts match nothing.  Repeated documents and repeated items are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm import textscan

Q, SHORT, _WIDEST_LETTER = 12, 30, 4
_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[9:14] = 32
_FILTER_BITS = 24


def folded(data: np.ndarray) -> np.ndarray:
    return _BLANK[textscan.lower_ascii(data)]


def _q_grams(data: np.ndarray) -> np.ndarray:
    sums = textscan.prefix_hashes(data)
    if len(sums) <= Q:
        return np.zeros(0, np.uint64)
    return textscan.mix((sums[Q:] - sums[:-Q]) * textscan.powers(textscan._INVERSE, len(sums))[: len(sums) - Q])


class ShortItems:
    """Items that are looked up whole, by the hash of their bytes."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.known: dict[int, dict[int, list[int]]] = {}
        for i, text in items:
            data = np.frombuffer(text, np.uint8)
            key = textscan.span_hashes(textscan.prefix_hashes(data), np.array([0]), np.array([len(data)]))
            self.known.setdefault(len(text), {}).setdefault(int(key[0]), []).append(i)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Each place between word ends where an item stands in folded bytes."""
        if not self.known or not len(data):
            return
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~(textscan.is_word(data[1:]) & textscan.is_word(data[:-1]))
        edge[offsets] = True
        starts = np.flatnonzero(edge[:-1] & (data != 32))
        sums = textscan.prefix_hashes(data)
        row_end = offsets[np.searchsorted(offsets, starts, "right")]
        for size, keys in self.known.items():
            at = starts[starts + size <= row_end]
            at = at[edge[at + size]]
            hashes = textscan.span_hashes(sums, at, at + size)
            for a, key in zip(at[(own := np.isin(hashes, np.array(list(keys), np.uint64)))].tolist(), hashes[own].tolist()):
                for i in keys[key]:
                    yield int(np.searchsorted(offsets, a, "right")) - 1, i, a, a + size, 0


class ItemIndex:
    """The q-grams of one slice of the benchmark, sorted, with their items and places."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float) -> None:
        every = [(i, folded(np.frombuffer(x.encode(), np.uint8)).tobytes().strip()) for i, x in items]
        self.short = ShortItems([(i, x) for i, x in every if 0 < len(x) < SHORT])
        self.items = [(i, x) for i, x in every if len(x) >= SHORT]
        self.texts = [x.decode() for _, x in self.items]
        sizes = np.array([len(x) for _, x in self.items], int)
        cost = Q + _WIDEST_LETTER - 1  # q-grams of bytes that one edited letter can spoil
        self.edits = np.minimum((np.array([len(x) for x in self.texts]) * edit_share).astype(int), (sizes - Q) // cost)
        self.least = sizes - Q + 1 - cost * self.edits
        grams = [_q_grams(np.frombuffer(x, np.uint8)) for _, x in self.items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), np.array([len(g) for g in grams], int))[order]
        self.place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray, shortest: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item id, start, end and edits of each passage; places count bytes of the block."""
        data = folded(data)
        if shortest < SHORT:
            yield from (x for x in self.short.search(data, offsets) if x[3] - x[2] >= shortest)
        if not len(self.items):
            return
        hashes = _q_grams(data)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.hashes, hashes[at]), np.searchsorted(self.hashes, hashes[at], "right")
        many = high - low
        at = np.repeat(at, many)
        which = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        item, diagonal = self.item[which], at - self.place[which]
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[row + 1]
        row, item, diagonal = row[inside], item[inside], diagonal[inside]
        width = _WIDEST_LETTER * (self.edits[item] + 1)
        band = diagonal // width
        keys = np.concatenate([np.stack([row, item, band - k], 1) for k in (0, 1)])
        bands, counts = np.unique(keys, axis=0, return_counts=True) if len(keys) else (keys, np.zeros(0, int))
        end_of = {}
        for r, i, b in bands[counts >= self.least[bands[:, 1]]].tolist():
            width = _WIDEST_LETTER * (int(self.edits[i]) + 1)
            start, size = max(b * width, int(offsets[r])), len(self.items[i][1])
            if end_of.get((r, i), -1) > start + width:
                continue  # the passage that the band before held
            region = data[start : min(b * width + 2 * width + size + width, int(offsets[r + 1]))].tobytes()
            found = self._aligned(i, region)
            if found:
                end_of[r, i] = start + found[1]
                yield r, self.items[i][0], start + found[0], start + found[1], found[2]

    def _aligned(self, item: int, region: bytes) -> tuple[int, int, int] | None:
        exact = region.find(self.items[item][1])
        if exact >= 0:
            return exact, exact + len(self.items[item][1]), 0
        text, edits = region.decode(errors="ignore"), int(self.edits[item])
        lead = len(region) - len(region.decode(errors="ignore").encode())
        end, cost = banded_end(self.texts[item], text, len(text) - len(self.texts[item]) + edits)
        if cost > edits:
            return None
        length, _ = banded_end(self.texts[item][::-1], text[:end][::-1], 2 * edits, free_start=False)
        return lead + len(text[: end - length].encode()), lead + len(text[:end].encode()), cost


def banded_end(item: str, text: str, band: int, free_start: bool = True) -> tuple[int, int]:
    """Where the stretch of text nearest to the item ends, and its edits.

    The item's letter ``i`` is held against the text's letters from ``i - band`` to ``i + band``.
    """
    band = max(band, 1)
    far = len(item) + len(text) + 1
    letters = np.full(len(item) + 3 * band + len(text) + 2, -1)
    letters[band : band + len(text)] = [ord(c) for c in text]
    shift = np.arange(2 * band + 1)
    places = shift - band  # letters of the text before each cell, less those of the item
    costs = np.where((places >= 0) & (places <= len(text)), 0 if free_start else places, far)
    for i, letter in enumerate(item, 1):
        other = costs + (letters[i - 1 + shift] != ord(letter))
        other[:-1] = np.minimum(other[:-1], costs[1:] + 1)
        other[(places + i < 0) | (places + i > len(text))] = far
        costs = np.minimum.accumulate(other - shift) + shift
        costs[(places + i < 0) | (places + i > len(text))] = far
    best = int(np.argmin(costs))
    return int(places[best]) + len(item), int(costs[best])


def _slices(docs: DataFrame, benchmark: DataFrame, edit_share: float, slice_bytes: int) -> list[Broadcast]:
    """One index for each part of the benchmark of about ``slice_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("long").alias("i"), F.col("text").cast("string").alias("x")).where(F.length("x") > 0)
    total = items.agg(F.sum(F.octet_length("x"))).first()[0] or 0
    n = -(-total // slice_bytes)
    parts = (items.where(F.pmod(F.xxhash64("i", "x"), F.lit(n)) == k).collect() for k in range(n))
    return [docs.sparkSession.sparkContext.broadcast(ItemIndex([(r.i, r.x) for r in part], edit_share)) for part in parts if part]


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs["text"].cast("string").alias("_text"))


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, slice_bytes: int = 8 << 20) -> DataFrame:
    """One row for each passage: doc_id, item_id, start and end in bytes of UTF-8, and edits."""
    schema = "doc_id long, item_id long, start long, end long, edits int"
    ready = docs.select(docs["doc_id"].cast("long").alias("_id"), docs["text"].cast("string").alias("_text"))

    def search(index: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in textscan.blocks(batch, "_text"):
                    found = [(rows.column(0)[r].as_py(), i, a - int(offsets[r]), b - int(offsets[r]), e) for r, i, a, b, e in index.value.search(data, offsets)]
                    columns = list(zip(*found)) or [()] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()])], ["doc_id", "item_id", "start", "end", "edits"])

        return ready.mapInArrow(scan, schema)

    found = [search(x) for x in _slices(docs, benchmark, edit_share, slice_bytes)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, slice_bytes: int = 8 << 20, shortest: int = SHORT) -> DataFrame:
    """The documents that hold no passage of the benchmark, unchanged.

    Items of fewer than ``shortest`` bytes remove no document; with 0, each does that a document quotes.
    """
    ready = _with_row(docs)

    def free_of(docs: DataFrame, index: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in textscan.blocks(batch, "_text"):
                    clean = np.ones(rows.num_rows, bool)
                    clean[[r for r, *_ in index.value.search(data, offsets, shortest)]] = False
                    yield rows.filter(pa.array(clean))

        return docs.mapInArrow(scan, docs.schema)

    return reduce(free_of, _slices(docs, benchmark, edit_share, slice_bytes), ready).select("_row.*")
