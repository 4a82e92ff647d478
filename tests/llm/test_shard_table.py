"""Documents written by shard against a lookup of each key."""

from __future__ import annotations

import os
from collections import Counter

from lapsewise.llm import shard_table


def test_every_document_lies_whole_in_the_shard_of_its_slot(spark, scratch):
    """Invented rows: repeated ids, missing ids and texts, a very long text and columns named like those added."""
    names = [f"part {i}" for i in range(7)]
    rows = [(i % 400, f"text {i}", "own", -1) for i in range(500)] + [(None, "x", "own", -1), (None, "x", "own", -1), (None, None, None, None), (900, None, "own", 1), (901, "long " * 50_000, "own", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    folder = os.path.join(scratch, "shards")
    stored = shard_table.write_shards(frame, folder, names).collect()
    assert Counter((r["doc_id"], r["text"]) for r in stored) == Counter(r[:2] for r in rows)
    table = shard_table.lookup_table(names)
    assert all(r["shard"] == names[table[r["slot"]]] for r in stored)
    assert len({(r["doc_id"], r["shard"]) for r in stored if r["doc_id"] is not None}) == 402
    assert {f.split("=")[0] for f in os.listdir(folder) if f[0] not in "._"} == {"shard"}


def test_report_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "é b"), (2, None)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_chars"]) for r in shard_table.document_shards(frame).collect()) == [(1, 3), (2, 0)]
    assert shard_table.document_shards(frame.limit(0)).collect() == []
