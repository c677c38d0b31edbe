"""Blocks of documents that ask each other which hashes they have in common.

Documents are dealt out by a hash to blocks of about the same size.  A block names each hash
once, however often it occurs there, and sends it to the bucket that the hash belongs to; a
bucket looks at what all blocks have sent and answers each of them.  A hash that a third of
all documents hold thus reaches its bucket once a block, and no task gets more than a block
of text or a bucket of hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm import textscan

BUCKET_BLOCKS = 4  # blocks' worth of text for each bucket
ASKED = "bucket int, block int, keys binary, more binary"
ANSWERED = "block int, kind int, keys binary, more binary"


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """doc_id, text and block of each document, and the number of buckets to ask."""
    own = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    n = -(-(own.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    return own.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")), -(-n // BUCKET_BLOCKS)


def read_block(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a block and each row's offset in them."""
    rows = pa.RecordBatch.from_arrays([table.column("text").cast(pa.large_string()).combine_chunks()], ["text"])
    _, data, offsets = next(textscan.blocks(rows, max_bytes=1 << 62))
    return data, offsets


def ask(block: int, keys: np.ndarray, more: np.ndarray | None, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Rows that take the sorted keys, and what belongs to them, to their buckets."""
    bounds = [0, *np.searchsorted(keys, np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)).tolist(), len(keys)]
    for bucket, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            yield bucket, block, keys[a:b].tobytes(), b"" if more is None else more[a:b].tobytes()


def table_of(rows: Iterator[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def joined(parts: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and the row of each."""
    each = [np.frombuffer(x, kind) for x in parts.to_pylist()]
    return (np.concatenate(each) if each else np.zeros(0, kind)), np.repeat(np.arange(len(each)), [len(x) for x in each])


def answer(asked: DataFrame, judge: Callable[[pa.Table], Iterator[tuple]]) -> DataFrame:
    """What ``judge`` makes of all that was sent to a bucket: rows of ``ANSWERED``."""
    return asked.groupBy("bucket").applyInArrow(lambda table: table_of(judge(table), ANSWERED), ANSWERED)


def shared_keys(table: pa.Table, kind: int = 0) -> Iterator[tuple]:
    """Tells each block which of its keys other blocks have sent too."""
    keys, row = joined(table.column("keys"), np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = np.zeros(len(keys), bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    for block, own in zip(table.column("block").to_pylist(), np.split(np.arange(len(keys)), np.searchsorted(row, np.arange(1, len(table))))):
        if shared[own].any():
            yield block, kind, keys[own][shared[own]].tobytes(), b""


def answers_of(table: pa.Table, kind: int, of: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All keys that a block got back with ``kind``, sorted, and what came with them."""
    own = table.filter(pa.compute.equal(table.column("kind"), kind))
    keys, more = joined(own.column("keys"), np.uint64)[0], joined(own.column("more"), of)[0]
    order = np.argsort(keys, kind="stable")
    return keys[order], more[order] if len(more) else more


def places_in(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted known ones, and where."""
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return (known[at] == values if len(known) else np.zeros(len(values), bool)), at


def least_of_next(values: np.ndarray, n: int, largest: bool = False) -> np.ndarray:
    """The least, or largest, of each ``n`` consecutive values."""
    if len(values) < n:
        return values[:0]
    pick = np.maximum if largest else np.minimum
    padded = np.concatenate([values, np.full(-len(values) % n, values[-1])]).reshape(-1, n)
    ahead = pick.accumulate(padded, axis=1).ravel()
    back = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[: len(values) - n + 1], ahead[n - 1 : len(values)])
