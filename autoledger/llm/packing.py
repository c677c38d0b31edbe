"""Pack tokenized documents into training sequences without padding.

Harmonic packing sorts documents by length into classes: class ``k`` holds those of which exactly
``k`` fit into a sequence, whatever their lengths in the class.  A sequence takes ``k`` whole
documents of one class, and the next of that class is cut to fill what they leave free; its rest
goes on in the class of its new length.  So at most one document is cut for each sequence.
Documents longer than a sequence fill whole ones first.  Each task fills its own sequences while
it reads, so nothing is shuffled and no task waits for another.

A null or empty text is a document of its end id alone.  Repeated rows are packed again.  The name
of a special token in a text is encoded as that token, as the tokenizer does by itself.
Only ``doc_id`` and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from autoledger.llm import textscan

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_SCAN_BYTES = 2 << 20
_KNOWN_UNITS = 1_000_000


class UnitTokenizer:
    """Token ids of whole texts, encoding each distinct stretch of text once.

    A byte-level tokenizer never joins a letter to white space that follows it, so a text can
    be cut before every run of white space and its parts encoded alone.  Special tokens must not
    hold white space.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and where each row's ids start."""
        cuts = unit_starts(data, offsets)
        ends = np.append(cuts[1:], len(data))
        keys = textscan.mix(textscan.span_hashes(textscan.prefix_hashes(data), cuts, ends) ^ (ends - cuts).astype(np.uint64))
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > _KNOWN_UNITS:
            self.forget()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = first[~known]
        if len(new):
            raw = data.tobytes()
            found = [e.ids for e in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(cuts[new].tolist(), ends[new].tolist())], add_special_tokens=False)]
            more = np.cumsum([len(x) for x in found]) + self.starts[-1]
            slots = np.arange(len(new)) + len(self.starts) - 1
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32)])
            self.starts = np.concatenate([self.starts, more])
            put = at[~known]
            self.keys, self.slots = np.insert(self.keys, put, distinct[~known]), np.insert(self.slots, put, slots)
            at = np.searchsorted(self.keys, distinct)
        slots = self.slots[at][which] if len(distinct) else np.zeros(0, np.int64)
        sizes = self.starts[slots + 1] - self.starts[slots]
        to = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(to[-1]) + np.repeat(self.starts[slots] - to[:-1], sizes)]
        return ids, to[np.searchsorted(cuts, offsets)]


@functools.cache
def unit_tokenizer(path: str) -> UnitTokenizer:
    """One for each worker process, so that later tasks know what earlier ones encoded."""
    return UnitTokenizer(path)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut: at each row's start and before white space that follows other text.

    Bytes that can end a white-space character beyond ASCII never have a cut behind them.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = textscan.is_space(data)
    cut = space.copy()
    cut[0] = True
    cut[1:] &= ~space[:-1] & ((data[:-1] < 0x1C) | (data[:-1] > 0x1F))
    if len(data) > 3:
        wide = np.flatnonzero(cut[3:] & (data[2:-1] >= 0x80)) + 3
        cut[wide[(data[wide - 2] == 0xC2) | np.isin(data[wide - 3], (0xE1, 0xE2, 0xE3))]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Piece(NamedTuple):
    """Consecutive ids of a document, from its id number ``start`` on."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class SequenceFiller:
    """Gives pieces their sequence and offset.

    Fewer than ``2 * sqrt(capacity)`` classes hold any length, and what waits in one is shorter than a sequence.
    """

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[Piece]] = {}
        self.free: dict[int, int] = {}

    def add(self, piece: Piece) -> Iterator[tuple[Piece, int, int]]:
        while len(piece.ids) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            yield from self._placed([whole])
        while len(piece.ids):
            k = self.capacity // len(piece.ids)
            waiting, free = self.waiting.pop(k, []), self.free.pop(k, self.capacity)
            if len(waiting) == k:  # one more than fits, so some of it is left
                part, piece = piece.cut(free)
                yield from self._placed([*waiting, part])
            elif len(piece.ids) == free:
                yield from self._placed([*waiting, piece])
                return
            else:
                self.waiting[k], self.free[k] = [*waiting, piece], free - len(piece.ids)
                return

    def finish(self) -> Iterator[tuple[Piece, int, int]]:
        """What still waits, in full sequences and then some whose lengths are powers of two."""
        rest = [piece for k in sorted(self.waiting) for piece in self.waiting[k]][::-1]
        self.waiting, self.free = {}, {}
        for free in sequence_lengths(sum(len(piece.ids) for piece in rest), self.capacity):
            own = []
            while free:
                piece = rest.pop()
                if len(piece.ids) > free:
                    piece, later = piece.cut(free)
                    rest.append(later)
                own.append(piece)
                free -= len(piece.ids)
            yield from self._placed(own)

    def _placed(self, pieces: list[Piece]) -> Iterator[tuple[Piece, int, int]]:
        offset = 0
        for piece in pieces:
            yield piece, self.next_id, offset
            offset += len(piece.ids)
        self.next_id += 1


def sequence_lengths(total: int, capacity: int) -> list[int]:
    """Full sequences, then the binary digits of the rest, longest first."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: its place in the document and in a sequence.

    ``tokenizer`` is the path of a byte-level tokenizer file that every worker can read and
    ``capacity`` a power of two.  ``with_ids`` adds the piece's token ids.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two: {capacity}")
    schema = PIECES + ", ids array<int>" * with_ids
    fields = [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")] + [("ids", pa.list_(pa.int32()))] * with_ids + [("sequence_id", pa.int64()), ("offset", pa.int64())]
    order = [x.split()[0] for x in schema.split(", ")]

    def table(placed: Iterable[tuple[Piece, int, int]]) -> pa.RecordBatch:
        rows = [(p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, *([p.ids.astype(np.int32)] if with_ids else []), sequence, offset) for p, sequence, offset in placed]
        columns = list(zip(*rows)) or [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields]).select(order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = unit_tokenizer(tokenizer)
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for rows, data, offsets in textscan.blocks(batch, max_bytes=_SCAN_BYTES):
                ids, starts = units.encode(data, offsets)
                out: list[tuple[Piece, int, int]] = []
                for doc_id, a, b in zip(rows.column(0).to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    out.extend(filler.add(Piece(doc_id, 0, own, len(own))))
                yield table(out)
        yield table(filler.finish())

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(pack, schema)
