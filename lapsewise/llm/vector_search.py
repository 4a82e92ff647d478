"""Nearest neighbours by inner product with a forest of hash prefixes.

Vectors are dealt to shards of bounded size. In a shard, each tree sorts all its
vectors by a long string of hash bits. A query descends every tree to its longest matching
prefix; then all trees ascend together, a bit at a time, until the subtrees hold
enough candidates, which are ranked by exact inner products. To rank by inner
product rather than angle, vectors are lengthened to one common norm by an added
component.

Where neighbours are hardly nearer than strangers, no index can skip most of a
shard, so the number of candidates is a share of its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.vectors import matrix, one_vector_each, usable
from lapsewise.llm.workspace import kept

NEIGHBOURS = 20
TREES = 24
BITS = 32
SHARD_ROWS = 8192
CANDIDATE_SHARE = 0.6
_FOUND = "query_id long, vec_id long, score double"


def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(tree, row) hash strings, the first bit highest."""
    signs = np.einsum("nd,tdb->tnb", vectors, planes) >= 0
    return signs @ (np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1])


def _search(vectors: pa.Table, queries: pa.Table, longest: float, neighbours: int, share: float) -> pa.Table:
    if not vectors.num_rows or not queries.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    ids, own = vectors.column("vec_id").to_numpy(), matrix(vectors.column("embedding"))
    order = np.argsort(ids)
    ids, own = ids[order], own[order]
    query_ids, asked = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"))
    planes = np.random.default_rng(23).normal(size=(TREES, own.shape[1] + 1, BITS))
    missing = np.sqrt(np.maximum(1 - ((own / longest) ** 2).sum(axis=1), 0))
    keys = _strings(np.column_stack([own / longest, missing]), planes)
    forest = np.argsort(keys, axis=1, kind="stable")
    keys = np.take_along_axis(keys, forest, axis=1)
    wanted = _strings(np.column_stack([asked, np.zeros(len(asked))]), planes)
    enough = min(len(ids), max(neighbours + 1, int(np.ceil(share * len(ids)))))
    found = []
    lows, highs = (np.empty((BITS + 1, TREES, len(asked)), np.int64) for _ in range(2))
    for depth in range(BITS + 1):
        rest = np.uint64(BITS - depth)
        first = wanted >> rest << rest
        for t in range(TREES):
            lows[depth, t] = np.searchsorted(keys[t], first[t])
            highs[depth, t] = np.searchsorted(keys[t], first[t] + (np.uint64(1) << rest))
    sizes = (highs - lows).sum(axis=1)
    for q, query in enumerate(query_ids):
        hit, depth = np.zeros(len(ids), bool), int(np.flatnonzero(sizes[:, q] >= enough)[-1])
        while True:
            for t in range(TREES):
                hit[forest[t, lows[depth, t, q] : highs[depth, t, q]]] = True
            if depth == 0 or hit.sum() >= enough:
                break
            depth -= 1
        hit &= ids != query
        near = np.flatnonzero(hit)
        scores = own[near] @ asked[q]
        best = np.lexsort((near, -scores))[:neighbours]
        found.append((np.full(len(best), query), ids[near[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(embeddings: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, share: float = CANDIDATE_SHARE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's nearest vectors by inner product, ties to the smaller id.

    Both tables have vec_id and embedding; a query does not find its own id. Null ids, and
    null, zero and non-finite vectors take no part. Of vectors that share an id, the
    largest counts. Queries are compared in blocks with every shard.
    """
    base = kept(one_vector_each(embeddings.select("vec_id", "embedding")).where(usable("embedding") & F.col("vec_id").isNotNull()), "vectors")
    asked = kept(one_vector_each(queries.select("vec_id", "embedding")).where(usable("embedding") & F.col("vec_id").isNotNull()), "queries")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows, longest = base.agg(F.count("*"), F.max(F.sqrt(squares))).first()
    longest, shards, blocks = longest or 1.0, max(1, -(-rows // SHARD_ROWS)), max(1, -(-asked.count() // SHARD_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("asker", every(blocks))
    asked = asked.withColumn("asker", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    search = lambda own, wanted: _search(own, wanted, longest, neighbours, share)
    found = dealt.groupBy("shard", "asker").cogroup(asked.groupBy("shard", "asker")).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
