"""Vector links and neighbours against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lapsewise.llm import vector_copies, vector_search

ODD = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] + [1.0] * 63), (904, [float("inf")] + [1.0] * 63), (None, [1.0] * 64)]


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: 300 directions, a group of 40 near copies, exact copies and pairs."""
    random = np.random.default_rng(1)
    base = random.normal(size=(300, 64))
    base[200:240] = base[200] + random.normal(size=(40, 64)) * 0.12
    base[240:250] = base[240]
    base[250:300] = base[:50] + random.normal(size=(50, 64)) * 0.1
    return base.astype(np.float32).astype(float)


def frame(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + ODD
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)


def test_near_copies(spark, vectors, monkeypatch):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    for rows in (2000, 15):
        monkeypatch.setattr(vector_copies, "BLOCK_ROWS", rows)
        got = {r["vec_id"]: r for r in vector_copies.near_copies(frame(spark, vectors)).collect()}
        assert len(got) == 306 and all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in ODD)
        assert all(got[i]["n_links"] <= n for i, n in enumerate(links))
        assert sum(got[i]["n_links"] for i in range(300)) >= 0.99 * sum(links)
        assert {got[i]["component_id"] for i in range(200, 240)} == {200} and got[200]["kept"] and not got[201]["kept"]


def test_nearest(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 120)
    both = frame(spark, vectors)
    got = vector_search.nearest(both, both.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert len(got) == 15 * 20
    found = 0
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        own = [r for r in got if r["query_id"] == q]
        assert [r["rank"] for r in own] == list(range(1, 21)) and all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        found += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:20].tolist()))
    assert found >= 0.9 * len(got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_copies.near_copies(none).collect() == [] and vector_search.nearest(none, none).collect() == []


def test_recall_on_the_medium_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", "embedding").collect()
    ids, all_vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    got = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q in got:
        scores = all_vectors @ all_vectors[ids == q][0]
        scores[ids == q] = -np.inf
        hits += len(got[q] & set(ids[np.argsort(-scores)[:20]].tolist()))
    assert hits >= 0.9 * 20 * len(got)
