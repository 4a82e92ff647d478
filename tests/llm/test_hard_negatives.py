"""Hard negatives against a comparison of every anchor with every candidate."""

from __future__ import annotations

import math
import random

import numpy as np

from lapsewise.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def _expected(rows, anchors):
    good = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & good.keys():
        vector, label = good[a]
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in good.items() if i != a and len(v) == len(vector)]
        for worse, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            inside = sorted((s, i) for s, i, other in scores if other != label and 50 * -worse <= 100 * -s <= 95 * -worse)
            found |= {(a, positive, rank, i, -worse, -s) for rank, (s, i) in enumerate(inside[:3], 1)}
    return found


def _vectors():
    """Made-up vectors: loose groups, equal ones, a large group of copies, and rows that can't take part."""
    draw = random.Random(9)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + draw.gauss(0, 0.4) for x in draw.choice(centres)], draw.randint(0, 3), "") for i in range(700)]
    rows += [(1000 + i, centres[0], i % 2, "") for i in range(300)]
    rows += [(2000, None, 1, ""), (2001, [1.0] * 6, None, ""), (2002, [math.nan] * 6, 1, ""), (2003, [math.inf] + [0.0] * 5, 1, ""), (None, [1.0] * 6, 1, "")]
    rows += [(2004, [None] * 6, 1, ""), (2005, [0.0] * 6, 1, ""), (2006, [], 1, ""), (2010, [1.0, 2.0], 1, ""), (2011, [1.0, 1.9], 1, ""), (2012, [1.0, 1.5], 2, "")]
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label, note) for i, v, label, note in rows]


def test_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_ROWS", 300)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 60)
    rows = _vectors()
    table = spark.createDataFrame(rows + rows[:20], SCHEMA)
    found = mining.hard_negatives(table, table.where("vec_id % 5 = 0")).collect()
    expected = _expected(rows, {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0})
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert mining.hard_negatives(empty, empty).collect() == []
    assert mining.hard_negatives(one, one).collect() == []


def test_search_opens_few_nodes_of_well_grouped_vectors():
    draw = np.random.default_rng(1)
    centres = 100 * draw.normal(size=(50, 8))
    vectors = np.floor(np.repeat(centres, 100, axis=0) + draw.normal(size=(5000, 8)) * 5)
    tree = dict(zip(("rows", "reach", "child", "bounds"), mining.cover_tree(vectors)))
    assert sorted(tree["rows"][tree["child"] < 0]) == list(range(5000))
    search = mining._Search(tree | {"vectors": vectors, "vec_id": np.arange(5000)}, vectors[:1])
    best = search.best(0, np.ones(5000, bool), -np.inf, np.inf, 5)
    scores = vectors @ vectors[0]
    assert [i for _, i in best] == np.lexsort((np.arange(5000), -scores))[:5].tolist()
    assert sum(p.shape[1] for p in search.products.values()) < 1500
