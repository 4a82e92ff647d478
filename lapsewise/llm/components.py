"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.workspace import kept

TASK_LINKS = 2_000_000


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every other id to the smallest one that it reaches through the links given."""
    ids, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b, root = ends[: len(u)], ends[len(u) :], np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(after, ends, low)
        after = after[after]
        if (after == root).all():
            others = np.flatnonzero(root != np.arange(len(root)))
            return ids[others], ids[root[others]]
        root = after


def _merged_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= TASK_LINKS:
            yield _star_batch(waiting)
            waiting, rows = [], 0
    if waiting:
        yield _star_batch(waiting)


def _star_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    links = pa.Table.from_batches(batches)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in stars(*(links.column(c).to_numpy() for c in "uv"))], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the two columns of ``links``; component is the smallest id reachable.

    Alternates two steps that hang every node from the smallest neighbour it
    knows (once through larger, once through smaller neighbours) until nothing
    moves; the number of rounds grows with the logarithm of the graph's size. Before each round, every task
    replaces the links it reads by stars, which takes most of the rounds away.
    Links to oneself and links with a null end are ignored. No neighbour list
    is ever gathered in one place: minima are aggregated and joined back.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges, before = kept(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = now
        edges = edges.mapInArrow(_merged_in_task, "u long, v long")
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = kept(small.union(low).distinct(), "links")
