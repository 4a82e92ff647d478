"""Token ids and their shard files against the tokenizer applied to whole texts."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapsewise.llm import token_ids
from lapsewise.llm.token_ids import KnownWords, encode_batch, encode_texts, tokenizer, tokenizer_path
from lapsewise.llm.token_shards import perfect_hash, slots_of, stored_report

ODD = [None, "", " ", "\n", "a", " a", "a  b", "a   b", "a \n\n b", "tail  ", "tail \n", "tail ", "\t\tx\ty", "It's  we'll  no　　", "é é ́x İΣ ΑΣ.", "<|endoftext|> a<|endoftext|>b",
       "x" * 3000, "1 234,56 !! ??", "zero\x00byte \x00", "中文 字 🙂 🙂🙂", "\r\n\r\n line", "\x1c \x1f a", " a  b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    path = tokenizer_path(name)
    own, texts = Tokenizer.from_file(path), ODD + [" ".join(t or "" for t in ODD)]
    for row, ids, ends in encode_texts(open(path, encoding="utf-8").read(), pa.array(texts), 7):
        for i, text in enumerate(texts[row : row + len(ends) - 1]):
            assert ids[ends[i] : ends[i + 1]].tolist() == own.encode(text or "", add_special_tokens=False).ids + [7], repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_marks_and_white_space_in_any_order(name):
    # Texts made up for the test.
    path, draw = tokenizer_path(name), random.Random(1)
    signs = [*"aAbZé×÷çзЗ.,'’-  \n\t!1²İΣßſ̸中🙂\x00", "'s", "'ll", " the", "Ж, ", "longer" * 4]
    own, texts = Tokenizer.from_file(path), ["".join(draw.choices(signs, k=draw.randint(1, 8))) for _ in range(5000)]
    [(_, ids, ends)] = encode_texts(open(path, encoding="utf-8").read(), pa.array(texts), 7)
    want = [e.ids + [7] for e in own.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_marks_follow(name, monkeypatch):
    with open(tokenizer_path(name), encoding="utf-8") as source:
        definition = source.read()
    own, encoded = tokenizer(definition), []

    class Counted:
        def encode_batch_fast(self, texts, add_special_tokens):
            encoded.extend(texts)
            return own.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    known = KnownWords(Counted())
    monkeypatch.setattr(token_ids, "_known_words", lambda _: known)
    # Words made up for the test.
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4), 300_000)]
    for marks in (" ", ", ", "; "):
        encode_batch(definition, pa.array([" " + marks.join(words) + marks.strip()], pa.large_string()))
    assert sum(map(len, encoded)) < 2.5 * sum(map(len, words))


def test_round_trip(spark):
    own = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    rows = [(r[0], r[1]) for r in spark.read.parquet(path).select("doc_id", "text").collect()] + list(enumerate(ODD, 1000))
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array(own.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert [tuple(r) for r in stored_report(frame).orderBy("doc_id").collect()] == want


def test_repeated_and_missing_ids(spark):
    frame = spark.createDataFrame([(1, "a b", 0), (1, "a b", 1), (None, "c", 2), (2, None, 3)], "doc_id long, text string, shard int")
    got = sorted((tuple(r)[:3] for r in stored_report(frame).collect()), key=lambda r: r[1])
    assert got == [(None, 0, 2), (1, 2, 3), (1, 5, 3), (2, 8, 1)]
    assert stored_report(frame.limit(0)).collect() == []


def test_perfect_hash():
    hashes = np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64)
    hashes[1] = hashes[0]
    prints = np.arange(5000, dtype=np.uint32)
    levels, slots = perfect_hash(hashes)
    assert sorted(slots) == list(range(5000))
    stored = np.empty(5000, np.uint32)
    stored[slots] = prints
    assert (slots_of(levels, hashes, prints, stored) == slots).all()
    assert (slots_of(levels, hashes + np.uint64(1), prints + 9999, stored) == -1).all()
