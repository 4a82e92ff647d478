"""Line removal against a comparison of all lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lapsewise.llm import line_copies
from lapsewise.llm.line_copies import without_line_copies
from lapsewise.llm.workspace import kept


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rnd, text, edits):
    for _ in range(edits):
        at, kind = rnd.randrange(len(text)), rnd.randrange(3)
        text = text[:at] + ("" if kind == 0 else rnd.choice("abcé")) + text[at + (kind != 1) :]
    return text


def test_matches_all_pairs(spark):
    """Invented lines: families of near copies, exact copies, short lines, odd texts."""
    rnd = random.Random(8)
    pool = ["".join(rnd.choice("abcdefé ") for _ in range(rnd.choice([5, 9, 20, 21, 22, 60]))) for _ in range(25)]
    rows = [(i, "\n".join(edited(rnd, rnd.choice(pool), rnd.choice([0, 0, 1, 2, 3])) for _ in range(rnd.randrange(8)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, pool[-1] * 400), (64, pool[-1] * 400 + "x")]
    seen, want = [], []
    for doc_id, text in rows:
        left, lines = [], None if text is None else text.split("\n")
        for line in lines or []:
            near = len(line) >= 20 and any(len(s) >= 20 and abs(len(line) - len(s)) <= 2 and (len(s) < 1000 and distance(line, s) <= 2 or line[:-1] == s) for s in seen)
            if not near and (len(line) < 8 or line not in seen):
                left.append(line)
            seen.append(line)
        want.append((doc_id, None if text is None else "\n".join(left), len(lines or []), len(lines or []) - len(left)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit("x")).repartition(3)
    got = without_line_copies(frame).orderBy("doc_id").select("doc_id", "text", "n_lines", "n_removed").collect()
    assert [tuple(r) for r in got] == want
    assert sum(r[3] for r in want) > 60
    assert without_line_copies(frame.limit(0)).collect() == []


def test_lines_of_a_frequent_segment_meet_in_blocks(spark, monkeypatch):
    """Invented lines that share their first third; every other one is a near copy of the line before it."""
    monkeypatch.setattr(line_copies, "BLOCK_LINES", 4)
    rnd, rows = random.Random(5), []
    for i in range(0, 60, 2):
        line = "a common beginning, " + "".join(rnd.choice("abcdefgh") for _ in range(40))
        rows += [(i, line), (i + 1, line[:-1] + "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = without_line_copies(frame).orderBy("doc_id").select("doc_id", "n_removed").collect()
    assert [tuple(r) for r in got] == [(i, i % 2) for i in range(60)]
    seen = []
    monkeypatch.setattr(line_copies, "kept", lambda df, name: seen.append((name, table := kept(df, name))) or table)
    without_line_copies(spark.createDataFrame([(i, rows[0][1]) for i in range(50)], "doc_id long, text string"))
    assert dict(seen)["first-lines"].count() == 1 and dict(seen)["line-keys"].count() == 0


def test_any_two_edits_are_found(spark):
    """Short strings of two letters, of which many segments are alike and few stay whole."""
    rnd = random.Random(3)
    strings = ["".join("ab"[i >> k & 1] for k in range(size)) for size in (6, 7) for i in range(1 << size)]
    for _ in range(3):
        chosen = rnd.sample(strings, 12)
        want = {i for i, line in enumerate(chosen) if any(distance(line, s) <= 2 for s in chosen[:i])}
        frame = spark.createDataFrame(list(enumerate(chosen)), "doc_id long, text string")
        assert {r.doc_id for r in without_line_copies(frame, least=3).where("n_removed = 1").collect()} == want


def test_rows_without_id_and_repeated_rows(spark):
    """Rows without an id come first; rows equal in id and text are treated alike."""
    line = "one line that stands in several documents"
    frame = spark.createDataFrame([(None, line), (1, line), (1, line), (2, "Read more"), (3, "Read more\n}"), (4, "}")], "doc_id long, text string")
    got = without_line_copies(frame).select("doc_id", "text", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, line, 0), (1, "", 1), (1, "", 1), (2, "Read more", 0), (3, "}", 1), (4, "}", 0)], key=str)
