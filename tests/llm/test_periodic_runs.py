"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

from lapsewise.llm.periodic_runs import run_report, with_runs


def _runs(words):
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(24, 3 * period) and not any(
                all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period)
            ):
                found.append((start, length, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    """Made-up texts: stretches of random words from small sets, some of them repeated."""
    draw = random.Random(3)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 5)):
            piece = [draw.choice("abcdefgh"[: draw.randint(1, 8)]) for _ in range(draw.choice([1, 2, 3, 7, 8, 15, 16, 17, 31, 33, 40]))]
            words += piece * draw.choice([1, 2, 3, 4, 9]) + piece[: draw.randint(0, len(piece))]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_of_a_full_search(spark):
    texts = _texts() + ["", " \t\n", None, "word " * 5000, "один два три " * 12, "A a " * 12, "x" * 100_000, "a b c " * 7 + "a b"]
    rows = with_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").translate(str.maketrans("\t\n", "  ")).split(" ")
        words = [w for w in words if w]
        expected = _runs(words) if len(words) < 2000 else [(0, 5000, 1)]
        assert [tuple(r) for r in row["runs"]] == expected
        assert row["collapsed"] == _collapsed(words, expected)


def test_report_names_the_run_of_most_repeats(spark):
    texts = [(1, "a b c " * 9 + "x y " * 15), (1, "a b c " * 9 + "x y " * 15), (None, "a " * 30 + "b " * 30), (4, None)]
    rows = run_report(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in rows] == [(None, 2, 0, 30, 1, 30000), (1, 2, 27, 30, 2, 15000), (1, 2, 27, 30, 2, 15000), (4, 0, None, None, None, None)]
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"]


def test_empty_table_and_clashing_columns(spark):
    schema = "runs int, doc_id long, text string, _found string"
    assert with_runs(spark.createDataFrame([], schema)).collect() == []
    row = with_runs(spark.createDataFrame([(7, 1, "a b", "kept")], schema.replace("_found", "note"))).first()
    assert row.asDict() == {"doc_id": 1, "text": "a b", "note": "kept", "runs": [], "collapsed": "a b"}
