"""Find stretches of a text that repeat themselves, and keep one period of each.

A run is a stretch of words whose smallest period, the distance at which its words recur, fits
into it at least twice, and that no word next to it continues.  Runs are found with a dictionary
of basic factors: for every power of two it gives each stretch of that many words a number,
equal for equal stretches of one document, from the numbers of its two halves.

Places of one number that follow each other within half the factor's length form an
arithmetic progression, as the factor then has their distance as a period.  A run shows as two
places of one number whose distance is its period: either both lie in one progression, or one
is the last place of its progression or the other the first of a later one.  So only these pairs
propose periods, which keeps their number in proportion to the text however often it repeats
itself.  The dictionary then tells how far each proposal reaches on both sides.

Words are runs without ASCII white space, unchanged.  Null, empty and blank texts have no words
and no runs.  Each row is judged by itself, repeated rows alike.  Only ``doc_id`` and ``text``
are read, and whole rows are dealt to a task, so a text must fit into a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from autoledger.llm import textscan

SHORTEST = 12  # words that a run must have
_LEAST_FACTOR = 4  # every run of at least SHORTEST words has such a factor twice
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Factors:
    """Numbers of all stretches of 1, 2, 4, ... words that occur more than once in their document.

    ``levels[k][i]`` belongs to the ``2 ** k`` words from word i; 0 stands for a stretch that is
    unique or leaves its document.  Each level ends in a 0 for places outside the text.
    """

    def __init__(self, words: np.ndarray, rows: np.ndarray) -> None:
        self.size = len(words)
        self.levels: list[np.ndarray] = []
        at, pairs, length = np.arange(self.size), rows * (int(words.max(initial=0)) + 1) + words, 1
        while True:
            _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
            often = count[number] > 1
            if not often.any():
                break
            level = np.zeros(self.size + 1, np.int64)
            level[at[often]] = number[often] + 1
            self.levels.append(level)
            at = at[often]
            at = at[at + length < self.size]
            at = at[level[at + length] > 0]
            pairs = level[at] * (len(count) + 1) + level[at + length]
            length *= 2

    def reach(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from each a and b on, or before them, are the same."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = (a - total - 2**k, b - total - 2**k) if back else (a + total, b + total)
            level = self.levels[k]
            x, y = (level[np.where((z >= 0) & (z < self.size), z, self.size)] for z in (x, y))
            total += np.where((x == y) & (x > 0), 2**k, 0)
        return total

    def proposals(self, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and periods under twice the factor's length that factors of level k hint at."""
        length, level = 2**k, self.levels[k]
        places = np.flatnonzero(level)
        places = places[np.argsort(level[places], kind="stable")]
        same = level[places[1:]] == level[places[:-1]]
        near = same & (np.diff(places) <= length // 2)
        firsts = np.flatnonzero(np.append(True, ~near))
        lasts = np.append(firsts[1:], len(places)) - 1
        count = lasts - firsts + 1
        first, last, number = places[firsts], places[lasts], level[places[firsts]]
        step = np.where(count > 1, (last - first) // np.maximum(count - 1, 1), 2 * length)
        within = (count > 1) & (length == _LEAST_FACTOR)  # larger factors repeat periods found before
        yield first[within], step[within]
        for later in range(1, len(first)):
            g = np.arange(len(first) - later)
            gap = first[later:] - last[:-later]
            g = g[(number[later:] == number[:-later]) & (gap < 2 * length)]
            if not len(g):
                break
            gap = gap[g]
            for end, moves in ((g, True), (g + later, False)):
                n = np.minimum(count[end], (2 * length - 1 - gap) // step[end] + 1)
                t = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                shift = t * np.repeat(step[end], n)
                yield np.repeat(last[g], n) - (shift if moves else 0), np.repeat(gap, n) + shift


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each run in the numbered words of the rows, in order."""
    factors = Factors(words, rows)
    found = [np.zeros((3, 0), np.int64)]
    for k in range(_LEAST_FACTOR.bit_length() - 1, len(factors.levels)):
        at, period = (np.concatenate(x) for x in zip(*factors.proposals(k)))
        keys = np.unique(period * factors.size + at)
        keys = keys[np.append(True, np.diff(keys) > 1)[: len(keys)]]  # neighbours of one period lie in one run
        period, at = np.divmod(keys, factors.size)
        start = at - factors.reach(at, at + period, back=True)
        end = at + period + factors.reach(at, at + period)
        long = end - start >= np.maximum(SHORTEST, 2 * period)
        found.append(np.stack([start, end, period])[:, long])
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (np.diff(start) > 0) | (np.diff(end) > 0))[: len(start)]  # multiples of a period come after it
    order = np.flatnonzero(new)
    order = order[np.lexsort((period[order], start[order]))]
    return start[order], end[order], period[order]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by single spaces."""
    before = np.append(0, np.cumsum(kept))[first]
    size = (ends - starts)[kept]
    blank = np.ones(len(size), np.int64)
    blank[before[1:][np.diff(before) > 0] - 1] = 0  # none after a row's last word
    to = np.append(0, np.cumsum(size + blank))
    text = np.full(to[-1], 32, np.uint8)
    place = np.arange(size.sum()) + np.repeat(to[:-1] - (np.cumsum(size) - size), size)
    text[place] = data[np.arange(size.sum()) + np.repeat(starts[kept] - (np.cumsum(size) - size), size)]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(to[before]), pa.py_buffer(text)).cast(pa.string())


def _collapse(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    starts, ends, first = textscan.words(data, offsets)
    letters = pa.py_buffer(data[textscan.covered(starts, ends, len(data))])
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), letters])
    words = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, end, period = find_runs(words, textscan.rows_of(first))
    gone = textscan.covered(start + period, end, len(words))
    ends_of = np.searchsorted(start, first)
    of = np.searchsorted(first, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - first[of]), pa.array(end - start), pa.array(period)], fields=list(RUN))
    return pa.RecordBatch.from_arrays(
        [rows.column(0), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(ends_of.astype(np.int32)), runs), _joined(data, starts, ends, first, ~gone)],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``runs`` and ``collapsed`` for each row of ``docs``.

    ``runs`` lists start, length and smallest period of every run of at least ``SHORTEST`` words,
    counted in words from 0, by start and then period.  ``collapsed`` is the text without the words
    that lie behind the first period of any run, joined by single spaces; it is never null.
    """
    own = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in textscan.blocks(batch):
                yield _collapse(rows, data, offsets)

    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
