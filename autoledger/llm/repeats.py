"""Remove repeated stretches of text by merging the Burrows-Wheeler transforms of shards.

A string of ``length`` bytes that occurs twice has the same lowest-hashed core in both places.
So each text is looked at only around the cores that are lowest in some such string, its
*places*, and what lies around a place is its context.  Blocks of documents are the shards:
they first learn which of their contexts occur elsewhere as a whole, which settles most copies,
and which have a core in common with other contexts.  Of the latter each shard sends a
positional Burrows-Wheeler transform: column by column, from the last, the letters in the order
of what follows them.  A merge needs no suffix sorted again.  It refines the interleaving of the
shards by one column at a time, dealing the next letter of each shard, and the ends of common
prefixes are carried along, so that repeated intervals show as neighbours with ``length`` bytes
in common.  Cores with very many contexts, such as the end of a passage that a third of all
documents quote, are settled by the hashes of their strings, which any number of tasks can count.

Texts are their UTF-8 bytes; null ones are empty.  Strings never cross documents, may overlap,
and are judged on the input.  Repeated rows are repeats of each other.  Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from autoledger.llm import blocks, textscan

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
_CONTEXTS, _MERGED, _STRINGS = 0, 1, 2  # kinds of answers
_REPEATED, _TO_MERGE, _TO_HASH = 1, 2, 4  # what a shard learns about a context
_NO_BYTE = 0xFF  # never occurs in UTF-8


class Places:
    """The places of a block of documents, with the core and the context of each."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.length, core = length, max(length * 5 // 8, 1)
        self.reach = length - core  # bytes before a core that can be in one string with it
        self.data, self.offsets = blocks.read_block(table)
        self.sums = textscan.prefix_hashes(self.data)
        ends = self.offsets[1:] - length + 1
        some = ends > self.offsets[:-1]
        self.at = np.zeros(0, np.int64)
        cores = self.at.astype(np.uint64)
        if some.any():
            starts = np.arange(len(self.data) - core + 1)
            cores = textscan.mix(textscan.span_hashes(self.sums, starts, starts + core))
            lowest = blocks.least_of_next(cores, self.reach + 1)
            lowest[~textscan.covered(self.offsets[:-1][some], ends[some], len(lowest))] = 0
            beside = np.zeros(self.reach, np.uint64)
            self.at = np.flatnonzero(blocks.least_of_next(np.concatenate([beside, lowest, beside]), self.reach + 1, largest=True) == cores)
        row = np.searchsorted(self.offsets, self.at, "right") - 1
        self.before = np.minimum(self.at - self.offsets[row], self.reach)
        self.after = np.minimum(self.offsets[row + 1] - self.at, length)
        self.core = textscan.mix(cores[self.at])
        whole = textscan.span_hashes(self.sums, self.at - self.before, self.at + self.after)
        self.context = textscan.mix(whole + (self.before * (length + 1) + self.after).astype(np.uint64)) & ~np.uint64(1)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """A place for each distinct context, by core, and how often the context occurs."""
        _, first, many = np.unique(self.context, return_index=True, return_counts=True)
        order = np.argsort(self.core[first], kind="stable")
        return first[order], many[order]

    def told(self, answers: pa.Table, what: int) -> np.ndarray:
        """Places whose contexts have been told to be ``what``."""
        known, codes = blocks.answers_of(answers, _CONTEXTS, np.uint8)
        own, at = blocks.places_in(self.context, known)
        own[own] = codes[at[own]] & what > 0
        return np.flatnonzero(own)

    def strings(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all strings around the places."""
        first, many = (self.at - self.before)[places], (self.before + self.after)[places] - self.length + 1
        starts = np.unique(np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many))
        return starts, textscan.mix(textscan.span_hashes(self.sums, starts, starts + self.length))

    def texts(self, places: np.ndarray) -> np.ndarray:
        """The contexts' letters: a row for each column of the contexts."""
        column = np.arange(self.reach + self.length)[:, None] - self.reach
        inside = (column >= -self.before[places]) & (column < self.after[places])
        return np.where(inside, self.data[np.where(inside, column + self.at[places], 0)], np.uint8(_NO_BYTE))


def transform(texts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Each column's letters in the order of what follows them, for each bucket on its own.

    ``texts`` has a row for each column; the buckets' numbers must ascend.
    """
    bucket = np.unique(bucket, return_inverse=True)[1]
    bucket = bucket.astype(np.min_scalar_type(len(bucket)))
    order, out = np.arange(texts.shape[1]), np.empty_like(texts)
    for j in range(len(texts) - 1, -1, -1):
        out[j] = texts[j][order]
        order = order[np.argsort(out[j], kind="stable")]
        order = order[np.argsort(bucket[order], kind="stable")]
    return out


def merge(columns: np.ndarray, shard: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last column at which a text has a string of ``length`` that another has.

    ``columns`` holds the shards' transforms side by side and ``shard`` each text's shard.  A text
    has letters only from ``before`` columns before its core on, up to ``after`` from there.
    Both results are -1 for a text without such a string.
    """
    n, reach = len(shard), len(columns) - length
    text = np.arange(n)
    ends = np.full(n + 1, len(columns))  # where the text at each rank stops to agree with the one before
    ends[[0, n]] = 0
    first, last = np.full(n, -1), np.full(n, -1)
    for j in range(len(columns) - 1, -1, -1):
        letters = np.empty(n, np.uint8)
        letters[np.argsort(shard[text], kind="stable")] = columns[j]
        deal = np.argsort(letters, kind="stable")
        letters, text = letters[deal], text[deal]
        ends[1:n] = np.where(letters[1:] == letters[:-1], np.minimum.reduceat(ends, deal + 1)[:-1], j)
        if j <= reach:
            agree = np.maximum(ends[:-1], ends[1:]) >= j + length
            found = text[agree]
            found = found[(j >= reach - before[found]) & (j + length <= reach + after[found])]
            first[found] = j
            last[found] = np.maximum(last[found], j)
    return first, last


def remove_repeats(docs: DataFrame, length: int = 400, block_bytes: int = 4 << 20, most_contexts: int = 2000, with_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if wanted, the bytes kept.

    Every byte goes that is covered by a string of ``length`` bytes which also starts elsewhere.
    A core with more than ``most_contexts`` contexts isn't merged in one task but hashed.
    """
    dealt, buckets = blocks.in_blocks(docs, block_bytes)

    def ask_contexts(table: pa.Table) -> pa.Table:
        places = Places(table, length)
        which, many = places.distinct()
        return blocks.table_of(blocks.ask(table.column("block")[0].as_py(), places.core[which], places.context[which] | (many > 1).astype(np.uint64), buckets), blocks.ASKED)

    def judge_contexts(table: pa.Table) -> Iterator[tuple]:
        cores, row = blocks.joined(table.column("keys"), np.uint64)
        contexts, _ = blocks.joined(table.column("more"), np.uint64)
        several, contexts = (contexts & np.uint64(1)).astype(bool), contexts & ~np.uint64(1)
        order = np.lexsort((contexts, cores))
        cores, contexts, several = cores[order], contexts[order], several[order]
        new_core = np.append(True, cores[1:] != cores[:-1])
        new = new_core | np.append(True, contexts[1:] != contexts[:-1])
        context, core = np.cumsum(new) - 1, np.cumsum(new_core) - 1
        elsewhere = np.bincount(context) > 1
        open_ = ~elsewhere & ~np.bincount(context, several).astype(bool)
        kinds = np.bincount(core[new])
        compared = (kinds > 1) & (np.bincount(core[new], open_) > 0)
        code = np.where(elsewhere[context], _REPEATED, 0) + np.where(new & compared[core], np.where(kinds[core] > most_contexts, _TO_HASH, _TO_MERGE), 0)
        codes, ids = np.zeros(len(order), np.uint8), np.zeros(len(order), np.uint64)
        codes[order], ids[order] = code, contexts
        yield from _replies(table, row, codes > 0, _CONTEXTS, ids, codes)

    def ask_merge(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return blocks.table_of(iter(()), blocks.ASKED)
        block, places = table.column("block")[0].as_py(), Places(table, length)
        strings = blocks.ask(block, np.unique(places.strings(places.told(answers, _TO_HASH))[1]), None, buckets)
        rows = [(buckets + bucket, *rest) for bucket, *rest in strings]
        which = places.told(answers, _TO_MERGE)
        which = which[np.unique(places.context[which], return_index=True)[1]]
        which = which[np.argsort(places.core[which], kind="stable")]
        slices = list(blocks.ask(block, places.core[which], np.arange(len(which)), buckets))
        own = [np.frombuffer(x[3], np.int64) for x in slices]
        columns = transform(places.texts(which), np.repeat(np.arange(len(own)), [len(x) for x in own]))
        for (bucket, *_), part in zip(slices, own):
            edges = np.stack([places.before[which[part]], places.after[which[part]]]).astype(np.int32)
            rows.append((bucket, block, places.context[which[part]].tobytes(), edges.tobytes() + columns[:, part].tobytes()))
        return blocks.table_of(iter(rows), blocks.ASKED)

    def judge_merge(table: pa.Table) -> Iterator[tuple]:
        if table.column("bucket")[0].as_py() >= buckets:
            yield from blocks.shared_keys(table, _STRINGS)
            return
        contexts, row = blocks.joined(table.column("keys"), np.uint64)
        edges, columns = [], []
        for n, sent in zip(np.bincount(row).tolist(), table.column("more").to_pylist()):
            edges.append(np.frombuffer(sent, np.int32, 2 * n).reshape(2, n))
            columns.append(np.frombuffer(sent, np.uint8, offset=8 * n).reshape(-1, n))
        before, after = np.concatenate(edges, axis=1)
        first, last = merge(np.concatenate(columns, axis=1), row.astype(np.min_scalar_type(len(table))), before, after, length)
        yield from _replies(table, row, first >= 0, _MERGED, contexts, np.stack([first, last], axis=1).astype(np.int32))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        places = Places(table, length)
        _, which, many = np.unique(places.context, return_inverse=True, return_counts=True)
        whole = np.union1d(np.flatnonzero(many[which] > 1), places.told(answers, _REPEATED))
        merged, ranges = blocks.answers_of(answers, _MERGED, np.int64)  # pairs of 32-bit numbers
        own, at = blocks.places_in(places.context, merged)
        first, last = ranges[at[own]].view(np.int32).reshape(-1, 2).astype(np.int64).T if own.any() else np.zeros((2, 0), np.int64)
        frame = places.at[own] - places.reach
        starts, hashes = places.strings(places.told(answers, _TO_HASH))
        _, same, times = np.unique(hashes, return_inverse=True, return_counts=True)
        starts = starts[(times[same] > 1) | blocks.places_in(hashes, blocks.answers_of(answers, _STRINGS)[0])[0]]
        gone = textscan.covered(
            np.concatenate([(places.at - places.before)[whole], frame + first, starts]),
            np.concatenate([(places.at + places.after)[whole], frame + last + length, starts + length]),
            len(places.data),
        )
        offsets = places.offsets
        begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
        rows = offsets[:-1][np.diff(offsets) > 0]
        begins[rows] = gone[rows]
        total = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
        kept, ends = places.data[~gone].tobytes(), np.append(0, np.cumsum(~gone))[offsets].tolist()
        texts = [kept[a:b] for a, b in zip(ends[:-1], ends[1:])]
        digests = [hashlib.sha256(x).hexdigest() for x in texts]
        return pa.table(
            [table.column("doc_id"), np.diff(offsets), total(gone), total(begins), pa.array(digests, pa.string()), pa.array(texts if with_text else [None] * len(texts), pa.binary())],
            [x.split()[0] for x in RESULT.split(", ")],
        )

    contexts = blocks.answer(dealt.groupBy("block").applyInArrow(ask_contexts, blocks.ASKED), judge_contexts)
    asked = dealt.groupBy("block").cogroup(contexts.groupBy("block")).applyInArrow(ask_merge, blocks.ASKED)
    answers = contexts.union(blocks.answer(asked, judge_merge))
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, RESULT)
    return found if with_text else found.drop("kept")


def _replies(table: pa.Table, row: np.ndarray, which: np.ndarray, kind: int, keys: np.ndarray, more: np.ndarray) -> Iterator[tuple]:
    """To each row's block the keys marked by ``which``, with what belongs to them."""
    for r, block in enumerate(table.column("block").to_pylist()):
        own = slice(*np.searchsorted(row, (r, r + 1)))
        if which[own].any():
            yield block, kind, keys[own][which[own]].tobytes(), more[own][which[own]].tobytes()
