"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import hashlib
import re

from lapsewise.llm.repeated_passages import removal_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def texts():
    """Invented texts: shared passages, copies, a repeat within a text, odd white space, empty and null."""
    filler = lambda a, n: " ".join(f"w{a}é{i}" for i in range(n))
    shared = filler("s", 30)
    return [
        (1, filler(1, 40) + "\n" + shared), (2, shared + "\t\t" + filler(2, 5)), (3, filler(1, 40)), (4, None), (5, ""), (6, "  \n "),
        (7, filler(7, 25) + " " + filler(7, 25) + " end "), (8, "x " * 60), (9, "x " * 30), (10, filler("s", 19)), (11, " a b\x0bc\x0cd"),
        (12, filler(12, 50_000)), (13, filler(13, 3) + " " + filler(12, 21)),
    ]


def test_matches_direct_search(spark):
    rows = texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in removal_report(frame).orderBy("doc_id").collect()]
    assert got == expected(rows, 20)


def test_empty_table(spark):
    assert removal_report(spark.createDataFrame([], "doc_id long, text string, part string")).collect() == []
