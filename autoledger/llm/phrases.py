"""Remove passages that an earlier document has already: repeated-phrase automata.

A passage is any ``n`` consecutive words of one document.  Recurring passages are confirmed
first: equal passages have the same lowest-hashed phrase inside, so only passages around
phrases that several blocks of documents hold, or one block repeats, are compared by hash.
Each block then compiles its recurring passages to an Aho-Corasick automaton over
numbered words, and streams all its documents through it to locate every occurrence.  The automaton
holds stretches of half a passage, end to end, so that every passage contains one whole; where
one occurs, the passages over it are compared by hash.  A word goes if a passage over it also
starts in a document with a smaller id.

Words are runs without ASCII white space, unchanged.  Null, empty and blank texts have none.
Documents of equal id don't affect each other, and a null id counts as the largest.  Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from autoledger.llm import blocks, textscan

PHRASE = 5
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
_LAST = np.iinfo(np.int64).max
_LETTER_BITS = 5  # a word is written with few letters, as an automaton's states search theirs one by one
_SHARED_PHRASE, _EARLIER = 0, 1


class Passages:
    """All passages of ``n`` words of a block, by their first word."""

    def __init__(self, table: pa.Table, n: int) -> None:
        self.n = n
        self.data, offsets = blocks.read_block(table)
        self.starts, self.ends, self.first = textscan.words(self.data, offsets)
        self.words = textscan.mix(textscan.span_hashes(textscan.prefix_hashes(self.data), self.starts, self.ends))
        rows = textscan.rows_of(self.first)
        self.hashes = textscan.windows(self.words, n)
        self.inside = rows[n - 1 :] == rows[: len(self.hashes)]
        self.doc = table.column("doc_id").fill_null(_LAST).to_numpy()[rows[: len(self.hashes)]]

    def phrases(self) -> np.ndarray:
        """The lowest-hashed phrase of each passage."""
        return textscan.mix(blocks.least_of_next(textscan.windows(self.words, min(PHRASE, self.n)), self.n - min(PHRASE, self.n) + 1))

    def earliest(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct passages among ``which``, with the smallest id and one place of each."""
        order = which[np.lexsort((self.doc[which], self.hashes[which]))]
        new = np.append(True, self.hashes[order[1:]] != self.hashes[order[:-1]])[: len(order)]
        return self.hashes[order[new]], self.doc[order[new]], order[new]

    def located(self, hashes: np.ndarray, first: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where passages start that begin in a document with an id over ``first``."""
        if not len(hashes):
            return places
        words = np.unique(self.words, return_inverse=True)[1]
        width = -(-int(words.max()).bit_length() // _LETTER_BITS) or 1
        text = (64 + (words[:, None] >> _LETTER_BITS * np.arange(width)) % (1 << _LETTER_BITS)).astype(np.uint8).tobytes().decode("ascii")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        step = (self.n + 1) // 2
        for at in (np.unique(-(-places // step) * step) * width).tolist():
            automaton.add_word(text[at : at + step * width])
        automaton.make_automaton()
        start = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) // width - step + 1
        near = textscan.covered(np.maximum(start - self.n + step, 0), start + 1, len(self.words))[: len(self.hashes)]
        near = np.flatnonzero(near & self.inside)
        recurring, which = blocks.places_in(self.hashes[near], hashes)
        return near[recurring & (self.doc[near] > first[which])]

    def kept_texts(self, gone: np.ndarray) -> list[bytes]:
        """Each document's other words, joined by single spaces."""
        starts, sizes = self.starts[~gone], (self.ends - self.starts)[~gone] + 1
        to = np.cumsum(sizes)
        out = np.append(self.data, np.uint8(32))[np.arange(to[-1] if len(to) else 0) + np.repeat(starts - to + sizes, sizes)]
        out[to - 1] = 32
        ends = np.append(0, to)[np.append(0, np.cumsum(~gone))[self.first]]
        raw = out.tobytes()
        return [raw[a : max(a, b - 1)] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def remove_repeats(docs: DataFrame, n: int = 13, block_bytes: int = 2 << 20, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, if wanted, the kept text of each document."""
    dealt, buckets = blocks.in_blocks(docs, block_bytes)

    def ask_phrases(table: pa.Table) -> pa.Table:
        passages = Passages(table, n)
        return blocks.table_of(blocks.ask(table.column("block")[0].as_py(), np.unique(passages.phrases()[passages.inside]), None, buckets), blocks.ASKED)

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return blocks.table_of(iter(()), blocks.ASKED)
        passages = Passages(table, n)
        shared, _ = blocks.places_in(passages.phrases(), blocks.answers_of(answers, _SHARED_PHRASE)[0])
        hashes, doc, _ = passages.earliest(np.flatnonzero(shared & passages.inside))
        return blocks.table_of(blocks.ask(table.column("block")[0].as_py(), hashes, doc, buckets), blocks.ASKED)

    def tell_earlier(table: pa.Table) -> Iterator[tuple]:
        keys, row = blocks.joined(table.column("keys"), np.uint64)
        doc, _ = blocks.joined(table.column("more"), np.int64)
        order = np.lexsort((doc, keys))
        new = np.append(True, keys[order[1:]] != keys[order[:-1]])
        late = np.zeros(len(keys), bool)
        late[order] = doc[order] > doc[order[new]][np.cumsum(new) - 1]
        for r, block in enumerate(table.column("block").to_pylist()):
            own = slice(*np.searchsorted(row, (r, r + 1)))
            if late[own].any():
                yield block, _EARLIER, keys[own][late[own]].tobytes(), b""

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        passages = Passages(table, n)
        hashes, first, places = passages.earliest(np.flatnonzero(passages.inside))
        known, _ = blocks.places_in(hashes, blocks.answers_of(answers, _EARLIER)[0])
        first[known] = np.iinfo(np.int64).min
        last = np.zeros(len(hashes), np.int64)
        own, at = blocks.places_in(passages.hashes, hashes)
        some = own & passages.inside
        np.maximum.at(last, at[some], passages.doc[some])
        recurring = known | (last > first)
        starts = passages.located(hashes[recurring], first[recurring], places[recurring])
        gone = textscan.covered(starts, starts + n, len(passages.words))
        texts = passages.kept_texts(gone)
        removed = np.append(0, np.cumsum(gone))[passages.first]
        return pa.table(
            [table.column("doc_id"), np.diff(passages.first), np.diff(removed), pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()), pa.array([x.decode() if with_text else None for x in texts], pa.string())],
            [x.split()[0] for x in RESULT.split(", ")],
        )

    phrases = blocks.answer(dealt.groupBy("block").applyInArrow(ask_phrases, blocks.ASKED), blocks.shared_keys)
    asked = dealt.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(ask_passages, blocks.ASKED)
    earlier = blocks.answer(asked, tell_earlier)
    found = dealt.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(remove, RESULT)
    return found if with_text else found.drop("kept")
