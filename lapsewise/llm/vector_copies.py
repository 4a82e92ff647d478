"""Near copies among embeddings by iterative quantisation.

On a bounded sample, rotations are learned that turn vectors into balanced
binary codes. Each code is cut into chunks, and every chunk indexes a table;
vectors that agree in a chunk meet in one task, where their cosine is computed
from the original vectors. A pair counts only in the first table that brings it
together, so links are counted without ever listing the pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lapsewise.llm.blocks import TASK_COLUMNS, in_blocks
from lapsewise.llm.components import connected_components
from lapsewise.llm.vectors import matrix, one_vector_each, usable
from lapsewise.llm.workspace import kept

SIMILAR = 0.95
SAMPLE_ROWS = 10_000
CHUNK_BITS = 16
CHUNKS = 24
BLOCK_ROWS = 2000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projections to ``bits`` signs) for unit vectors.

    Each rotation starts at random in the space of principal axes and is turned, round by
    round, to bring the sample closest to the corners of the cube that its signs name.
    """
    mean, dimensions, random = sample.mean(axis=0), sample.shape[1], np.random.default_rng(17)
    _, _, axes = np.linalg.svd((sample - mean).T @ (sample - mean))
    projected, found = (sample - mean) @ axes.T, []
    while sum(r.shape[1] for r in found) < bits:
        rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
        for _ in range(rounds):
            corners = np.where(projected @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(corners.T @ projected)
            rotation = (left @ right).T
        found.append(axes.T @ rotation)
    return mean, np.concatenate(found, axis=1)[:, :bits]


def _spanning(ids: np.ndarray, close: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect what ``close`` connects: fewer than there are ids."""
    links, left = [], close.any(axis=1)
    while left.any():
        frontier = [int(np.argmax(left))]
        left[frontier] = False
        while frontier:
            at = frontier.pop()
            new = np.flatnonzero(close[at] & left)
            left[new] = False
            links += [(ids[i], ids[at]) for i in new]
            frontier += new.tolist()
    return links


def _pairs(rows: pa.Table, similar: float) -> pa.Table:
    """For each vector of a task: how many partners it has found here first, and one link to each set it joins."""
    table, chunk, ids, block = (rows.column(c).to_numpy() for c in ("table", "chunk", "vec_id", "block"))
    across = rows.column("low_block")[0].as_py() != rows.column("high_block")[0].as_py()
    order = np.lexsort((ids, chunk, table))
    table, chunk, ids, block = table[order], chunk[order], ids[order], block[order]
    codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint16).reshape(len(order), -1)[order]
    units = _unit(matrix(rows.column("embedding")))[order]
    starts = np.flatnonzero(np.concatenate([[True], (table[1:] != table[:-1]) | (chunk[1:] != chunk[:-1])]))
    counts, links = np.zeros(len(ids), np.int64), []
    for a, b in zip(starts, np.append(starts[1:], len(ids))):
        if b - a < 2:
            continue
        close = units[a:b] @ units[a:b].T >= similar
        np.fill_diagonal(close, False)
        if across:
            close &= block[a:b, None] != block[None, a:b]
        if not close.any():
            continue
        links += _spanning(ids[a:b], close)
        for earlier in range(table[a]):
            own = codes[a:b, earlier]
            close &= own[:, None] != own[None, :]
        counts[a:b] += close.sum(axis=1)
    own = np.flatnonzero(counts)
    x, y = map(list, zip(*links)) if links else ([], [])
    return pa.table({
        "vec_id": pa.array(np.concatenate([ids[own], np.array(x, np.int64)]), pa.int64()),
        "partner": pa.array([None] * len(own) + y, pa.int64()),
        "links": pa.array(np.concatenate([counts[own], np.zeros(len(x), np.int64)]), pa.int64()),
    })


def near_copies(embeddings: DataFrame, similar: float = SIMILAR, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    ``n_links`` counts the other vectors found with a cosine of at least ``similar``,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the vectors
    with that id. The rotations are learned from at most ``sample_rows`` vectors picked by a
    hash; every vector is indexed. Null, zero and non-finite vectors link with nothing.
    Ids must not repeat with unlike vectors; if they do, the largest counts. Vectors
    have one common length.
    """
    spark = embeddings.sparkSession
    vectors = kept(one_vector_each(embeddings.select("vec_id", "embedding")), "vectors")
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    if not sample.num_rows:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    held = spark.sparkContext.broadcast(learn_rotations(_unit(matrix(sample.column("embedding"))), CHUNK_BITS * CHUNKS))

    @arrow_udf("binary")
    def codes(column: pa.Array) -> pa.Array:
        mean, projections = held.value
        signs = (_unit(matrix(column)) - mean) @ projections >= 0
        return pa.array([row.tobytes() for row in np.packbits(signs, axis=1)], pa.binary())

    chunk = F.conv(F.hex(F.substring("codes", F.col("table") * 2 + 1, F.lit(2))), 16, 10).cast("int")
    coded = kept(good.withColumn("codes", codes("embedding")), "codes")
    probes = coded.withColumn("table", F.explode(F.array(*map(F.lit, range(CHUNKS))))).withColumn("chunk", chunk)
    dealt = in_blocks(probes.withColumn("bucket", F.col("table") * (1 << CHUNK_BITS) + F.col("chunk")), "bucket", "vec_id", BLOCK_ROWS)
    found = kept(dealt.groupBy(*TASK_COLUMNS).applyInArrow(lambda rows: _pairs(rows, similar), "vec_id long, partner long, links long"), "vector-links")
    counts = found.where("partner is null").groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.where("partner is not null").select("vec_id", "partner")).withColumnRenamed("id", "vec_id")
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
