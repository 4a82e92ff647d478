"""Shingle links against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from lapsewise.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return [(i, len(sets[i]), root[i]) for i in ids]


def texts():
    """Invented texts: copies, near copies on both sides of the limit, chains, a common passage, empty and null."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(4))
    common, out = [word() for _ in range(40)], [None, "", " \n", "One two", "one TWO", "a b c d", "É x", "é x"]
    for _ in range(12):
        base = [word() for _ in range(rnd.choice([6, 30, 120]))]
        out.append(" ".join(base))
        for _ in range(7):
            base = list(base)
            for _ in range(rnd.randrange(0, max(2, len(base) // 20))):
                base[rnd.randrange(len(base))] = word()
            out.append("\t".join(base).upper() if rnd.random() < 0.3 else " ".join(base))
        out.append(" ".join(base[:20] + common))
    rnd.shuffle(out)
    return list(enumerate(out, 5))


def test_matches_all_pairs(spark, monkeypatch):
    rows = texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = expected(rows)
    assert len({r[2] for r in want}) < len(want) - 20
    assert [tuple(r) for r in shingle_join.linked_documents(frame).orderBy("doc_id").collect()] == want
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", 3)
    assert [tuple(r) for r in shingle_join.linked_documents(frame).orderBy("doc_id").collect()] == want


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, None, None), (None, "a b c d e f", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, keys string")
    assert sorted(r["keys"] or "" for r in shingle_join.one_of_each(frame).collect()) == ["", "x"]


def test_rows_of_equal_or_no_id_are_told_apart_by_text(spark):
    """Invented rows: a table loaded twice, copies without an id, and one id with two unlike texts."""
    rows = [(1, "a b c d e f"), (2, "g h i j k l"), (2, "A b c d e f"), (5, None), (None, "m n o p q r"), (None, "M n o p q r"), (None, "s t u v w x")]
    frame = spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(3)
    got = sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in shingle_join.one_of_each(frame).collect())
    assert got == [(0, "m n o p q r"), (0, "s t u v w x"), (1, "a b c d e f"), (2, "g h i j k l"), (5, "")]


def test_empty_table(spark):
    assert shingle_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
