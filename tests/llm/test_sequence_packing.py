"""Packed pieces put together again, and the padding they leave."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapsewise.llm.sequence_packing import choose_patterns, packed_pieces, tokenised
from lapsewise.llm.token_ids import tokenizer_path


def check(rows, pieces, most_padding):
    own = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    assert set(documents) == {r[0] for r in rows}
    for doc_id, text in rows:
        ids = b"".join(bytes(p["ids"]) for p in sorted(documents[doc_id], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p["doc_tokens"] * 4 == len(ids) and p["length"] * 4 == len(p["ids"]) for p in documents[doc_id])
    used = 0
    for own_pieces in sequences.values():
        at = 0
        for p in sorted(own_pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
        used += at
    assert len(sequences) * 2048 - used <= most_padding * used + 2047


def test_medium_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    frame = spark.read.parquet(path).select("doc_id", "text").repartition(5)
    check([tuple(r) for r in frame.collect()], packed_pieces(frame).collect(), 0.005)


@pytest.mark.parametrize("rows", [
    [(1, None), (2, ""), (3, "word " * 2047), (4, "word " * 2048), (5, "word " * 9000)],
    [(i, "one more word " * 366) for i in range(300)],
    [],
])
def test_odd_lengths(spark, rows):
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    check(rows, packed_pieces(frame).collect(), 0.005)


def test_patterns_use_no_piece_twice():
    lengths, counts = np.array([100, 156, 200, 256, 312, 512]), np.array([500, 500, 300, 700, 300, 3])
    used = choose_patterns(lengths, counts, 512)
    assert used and all((lengths * p).sum() <= 512 for _, p in used)
    assert (sum(n * p for n, p in used) <= counts).all()
    assert sum(n * (lengths * p).sum() for n, p in used) > 0.99 * (lengths * counts).sum()


@pytest.mark.parametrize("end_id, width", [(1, 2), (70_000, 4)])
def test_ids_move_between_tasks_as_narrow_as_they_can(spark, end_id, width):
    frame = spark.createDataFrame([(1, "some words"), (2, "word " * 3000)], "doc_id long, text string")
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as source:
        moved = tokenised(frame, source.read(), end_id, 2048).collect()
    assert all(len(r["ids"]) == width * r["n_tokens"] for r in moved)
    pieces = packed_pieces(frame, end_id=end_id).collect()
    assert sum(np.frombuffer(p["ids"], "<u4").tolist().count(end_id) for p in pieces) == 2
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)
