"""Chunked encoding against the tokenizers library on whole texts, and the way back."""

from __future__ import annotations

import os
import random

import numpy as np

from lapsewise.llm import chunked_tokens, token_ids
from lapsewise.llm.chunked_tokens import round_trip_report, with_ids, with_text


def _texts():
    """Made-up texts of words, marks, white space and rare characters that share long passages."""
    draw = random.Random(5)
    pieces = ["word", "don't", "we're", "'", "'r", "e", "ll ", " ", "  ", "\n", "\t ", " 　", "\xa0", "é", "слово", "漢字", "12", "3.5", "...", "<|endoftext|>", "<|endof", "\x00", "😀", "x" * 40]
    shared = ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(300)) for _ in range(4)]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 300))) for _ in range(60)]
    texts += [draw.choice(texts) + draw.choice(shared) + " " + draw.choice(shared) for _ in range(100)]
    return texts + ["", None, " ", "\n\n\n", "漢字かな" * 2000, "a" * 3000, "many words " * 20_000]


def test_ids_are_those_of_whole_texts_and_decode_to_them(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = _texts()
    encoded = with_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in encoded.collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == own.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
    for row in with_text(encoded.drop("text")).collect():
        assert row["text"] == (texts[row["doc_id"]] or "")


def test_cuts_at_almost_every_byte_change_nothing(monkeypatch):
    definition = chunked_tokens._definition(None)
    texts = [t or "" for t in _texts()][:160]
    data = "".join(texts).encode()
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    own = chunked_tokens.tokenizer(definition)
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(chunked_tokens, "CHUNK_BYTES", size)
        ids, counts = chunked_tokens.encode_chunked(definition, offsets, np.frombuffer(data, np.uint8))
        ends = np.cumsum(counts)
        for text, start, end in zip(texts, ends - counts, ends):
            assert ids[start:end].tolist() == own.encode(text, add_special_tokens=False).ids


def test_decoding_ids_that_are_no_text(spark):
    rows = spark.createDataFrame([(1, bytearray(np.array([50256, 447], "<u4").tobytes())), (2, None)], "doc_id long, ids binary")
    own = chunked_tokens.tokenizer(chunked_tokens._definition(None))
    assert {r["doc_id"]: r["text"] for r in with_text(rows).collect()} == {1: own.decode([50256, 447], skip_special_tokens=False), 2: ""}


def test_repeated_rows_extra_columns_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a b", 3), (1, "a b", 3), (None, None, None)], "doc_id long, text string, ids int")
    assert with_ids(rows).columns == ["doc_id", "text", "ids"]
    assert sorted(r["n_tokens"] for r in round_trip_report(rows).collect()) == [0, 2, 2]
    assert round_trip_report(rows.limit(0)).collect() == []


def test_frequent_words_stay_known_in_bounded_memory(monkeypatch):
    definition = chunked_tokens._definition(None)
    own, encoded = chunked_tokens.tokenizer(definition), []

    class Counted:
        def encode_batch_fast(self, words, add_special_tokens):
            encoded.extend(words)
            return own.encode_batch_fast(words, add_special_tokens=add_special_tokens)

    monkeypatch.setattr(token_ids, "KNOWN_WORDS", 100)
    known = token_ids.KnownWords(Counted())
    for i in range(50):
        words = [" often", " often,", *(f" w{i}x{j}" for j in range(30))]
        ids, starts, counts = known.look_up(words)
        for word, start, count in zip(words, starts, counts):
            assert ids[start : start + count].tolist() == own.encode(word, add_special_tokens=False).ids
    assert encoded.count(" often") == 1


def test_no_task_of_the_report_encodes_and_decodes(spark):
    report = round_trip_report(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert report._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
