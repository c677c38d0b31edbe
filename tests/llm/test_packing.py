"""Packed pieces against the tokenizer itself, on small texts made up for the test."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from autoledger.llm import packing

TEXTS = ["a  b", "x \n\n y", "  lead", "trail  ", "　 z 12 ,a", "", None, "tab\tq", "a b c'll don't", "a\x85 b  c", "<|endoftext|> hi", "a  <|endoftext|><|endoftext|>\n b<|endoftext|>", "ç è", "👍 ok", "word " * 5000, "same", "same"]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = spark.createDataFrame([(i, x, "en", 7) for i, x in enumerate(TEXTS)], "doc_id long, text string, start string, length int")
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", capacity=256, with_ids=True).collect()


def test_every_id_lies_in_one_piece(pieces):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        found[p.doc_id] += p.ids
    for i, text in enumerate(TEXTS):
        assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert all(p.doc_tokens == len(found[p.doc_id]) for p in pieces)


def test_sequences_have_no_gap_and_need_no_padding(pieces):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_whole_documents_of_one_class_and_one_cut():
    rng = np.random.default_rng(5)
    lengths = [1, 256, 255, 257, 128, 128, 64, 600] + rng.integers(1, 300, 2000).tolist()
    filler = packing.SequenceFiller(256, 0)
    full = [x for i, n in enumerate(lengths) for x in filler.add(packing.Piece(i, 0, np.arange(n), n))]
    last = list(filler.finish())
    sequences = defaultdict(list)
    for piece, sequence, _ in full:
        sequences[sequence].append(len(piece.ids))
    for parts in sequences.values():
        k = 256 // parts[0]
        assert sum(parts) == 256 and len(parts) - k in (0, 1)
        assert all(256 // n == k for n in parts[:k])
    assert len(full) + len(last) <= len(lengths) + 1 + len({s for _, s, _ in full + last})
    ids = defaultdict(list)
    for piece, _, _ in sorted(full + last, key=lambda x: x[0][:2]):
        ids[piece.doc_id] += piece.ids.tolist()
    assert [ids[i] for i in range(len(lengths))] == [list(range(n)) for n in lengths]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json").count() == 0
