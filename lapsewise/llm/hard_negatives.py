"""Hard negatives: vectors of another label that score almost as high as a true match.

Candidates are dealt to shards of bounded size, and each shard is kept as a cover tree: a
node's children lie within half its reach and cover everything below it. An added
component gives all vectors one length, so the nearest vectors are those of the highest inner product, and a
node's reach bounds the products of all that it covers. A search opens nodes from the highest bound
down, leaves out those that can't hold a score inside the window asked for, and compares single vectors exactly.

Vectors are rounded to whole steps first, so scores are whole numbers and ties are true ties.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.vectors import matrix
from lapsewise.llm.workspace import kept

STEPS = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95
SHARD_ROWS = 8192
BLOCK_ANCHORS = 4096
_SMALL = 16
_TOGETHER = 256
_TREE = "dims int, shard int, rows binary, reach binary, child binary, bounds binary, vec_id binary, label binary, vectors binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_NUMBERS = (np.int64, np.float64, np.int64, np.int64, np.int64, np.int64, np.float64)


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, reach, node below or -1) of all entries, and the bounds of each node's entries.

    An entry is a vector with all that it covers within its reach; one without a node below stands for itself.
    """
    lengths = (vectors**2).sum(axis=1)
    level = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
    rows, reach, child, bounds = [], [], [], [0]
    waiting, nodes = deque([(np.arange(len(vectors)), np.inf)]), 1
    while waiting:
        members, radius = waiting.popleft()
        while len(members):
            away = np.linalg.norm(level[members] - level[members[0]], axis=1)
            if radius == np.inf:
                radius = away.max() / 2
            near = away <= radius
            own, furthest = members[near], away[near].max()
            single = len(own) <= _SMALL or furthest == 0
            rows += own.tolist() if single else [own[0]]
            reach += [0.0] * len(own) if single else [furthest * (1 + 1e-9) + 1e-6]
            child += [-1] * len(own) if single else [nodes]
            if not single:
                waiting.append((own, furthest / 2))
                nodes += 1
            members = members[~near]
        bounds.append(len(rows))
    return np.array(rows, np.int64), np.array(reach), np.array(child, np.int64), np.array(bounds, np.int64)


def _grown(rows: pa.Table) -> pa.Table:
    vectors = matrix(rows.column("vector"))
    columns = *cover_tree(vectors), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors
    data = [pa.array([np.ascontiguousarray(c, t).tobytes()], pa.binary()) for c, t in zip(columns, _NUMBERS)]
    return pa.table([rows.column("dims").slice(0, 1), rows.column("shard").slice(0, 1), *data], ["dims", "shard", *(c.split()[0] for c in _TREE.split(", ")[2:])])


class _Search:
    """Inner products of some anchors with a tree's entries, computed for a node when it is first opened."""

    def __init__(self, tree: dict[str, np.ndarray], anchors: np.ndarray):
        self.tree, self.anchors, self.products = tree, anchors, {}
        self.lengths = np.linalg.norm(anchors, axis=1)

    def opened(self, node: int, anchor: int) -> tuple[slice, np.ndarray]:
        own = slice(*self.tree["bounds"][node : node + 2])
        if node not in self.products:
            self.products[node] = self.anchors @ self.tree["vectors"][self.tree["rows"][own]].T
        return own, self.products[node][anchor]

    def best(self, anchor: int, allowed: np.ndarray, low: float, high: float, wanted: int) -> list[tuple[float, int]]:
        """(-score, vec_id) of the ``wanted`` allowed vectors of highest score from ``low`` to ``high``, ties to smaller ids."""
        tree, found, waiting = self.tree, [], [(-np.inf, 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(found) == wanted and bound > found[-1][0]:
                break
            own, scores = self.opened(node, anchor)
            slack = tree["reach"][own] * self.lengths[anchor]
            least = -found[-1][0] if len(found) == wanted else low
            inside = (scores + slack >= least) & (scores - slack <= high)
            below = tree["child"][own]
            for entry in np.flatnonzero(inside & (below >= 0)):
                heapq.heappush(waiting, (-scores[entry] - slack[entry], below[entry]))
            rows, single = tree["rows"][own], np.flatnonzero(inside & (below < 0))
            single = single[allowed[rows[single]]]
            if len(single) > wanted:
                single = single[scores[single] >= np.partition(scores[single], -wanted)[-wanted]]
            found = sorted(found + list(zip(-scores[single], tree["vec_id"][rows[single]])))[:wanted]
        return found


def _searched(trees: pa.Table, anchors: pa.Table, wanted: int, least: int, most: int) -> pa.Table:
    """The best partners in one shard: of the same label, or for each positive the negatives in its window."""
    found = []
    if trees.num_rows and anchors.num_rows:
        tree = {c: np.frombuffer(trees.column(c)[0].as_buffer(), t) for c, t in zip(trees.column_names[2:], _NUMBERS)}
        tree["vectors"] = tree["vectors"].reshape(len(tree["vec_id"]), -1)
        vectors, columns = matrix(anchors.column("vector")), (anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives"))
        for place, (anchor, label, positives) in enumerate(zip(*columns)):
            if place % _TOGETHER == 0:
                search = _Search(tree, vectors[place : place + _TOGETHER])
            if positives is None:
                allowed = (tree["label"] == label) & (tree["vec_id"] != anchor)
                windows = [(None, None, -np.inf, np.inf)]
            else:
                allowed = tree["label"] != label
                windows = [(p["vec_id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100) for p in positives]
            for positive, score, low, high in windows:
                best = search.best(place % _TOGETHER, allowed, low, high, wanted) if low <= high else []
                found += [(anchor, positive, score, int(vec_id), -int(worse)) for worse, vec_id in best]
    columns = zip(*found) if found else [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])


def _whole_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """vec_id, label, vector and dims of the rows that take part, one for each id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(finite & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    one = good.groupBy("vec_id").agg(F.max(F.struct("embedding", F.col("label").cast("long").alias("label"))).alias("row"))
    whole = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * steps))
    return one.select("vec_id", "row.label", whole.alias("vector"), F.size("row.embedding").alias("dims"))


def hard_negatives(candidates: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, steps: int = STEPS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables have vec_id, embedding and label. Scores are inner products after each component x became
    floor(``steps`` * x); they must stay below 2**53. An anchor's positives are the
    ``positives`` other candidates of its label with the highest scores. For each of them, the first ``negatives``
    candidates of other labels are returned whose score is ``least_percent`` to ``most_percent`` of the
    positive's, ranked from 1. Ties go to the smaller id.

    Rows with a null id, label or vector, or with null or non-finite components take no part, and vectors only
    meet those of their own length. Of rows that share an id, the largest vector counts.
    """
    base, asked = kept(_whole_steps(candidates, steps), "candidates"), kept(_whole_steps(anchors, steps), "anchors")
    shards, blocks = max(1, -(-base.count() // SHARD_ROWS)), max(1, -(-asked.count() // BLOCK_ANCHORS))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    trees = kept(base.withColumn("shard", dealt(shards)).groupBy("dims", "shard").applyInArrow(_grown, _TREE), "cover-trees")
    trees = trees.withColumn("block", every(blocks))

    def search(questions: DataFrame, wanted: int) -> DataFrame:
        spread = questions.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))
        keys = ("dims", "shard", "block")
        look = lambda own, some: _searched(own, some, wanted, least_percent, most_percent)
        found = trees.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(look, _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    unknown = F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>")
    first = search(asked.withColumn("positives", unknown), positives)
    first = kept(first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")
    return search(asked.join(first, "vec_id"), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
