"""Texts cut into parts, and which hashes several parts share.

Each part holds the documents of one range of ids, few enough for one task.
Parts are kept as a bucketed table, so later steps that bring something back to
every part read its texts without another shuffle.

To find what occurs in several parts, every part sends the cells that its
hashes touch in one large count-min sketch, which is cut into slices by hash
range; a slice adds up the parts' cells and answers each part with the counts.
Counts can only be too high, so no hash that parts share is missed. Both
directions carry packed bytes, about one for each hash, and no part sends a
hash more than once, so copies never pile up in a slice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lapsewise.llm.workspace import new_folder

PART_BYTES = 16 << 20
SLICE_HASHES = 4 << 20
_CELL_BITS = 25
_CELLS = "slice int, part int, cells binary"
_COUNTS = "slice int, part int, counts binary"


def in_parts(documents: DataFrame) -> tuple[DataFrame, int]:
    """((part, doc_id, text), number of slices): parts in ascending order of doc_id; null ids come first."""
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))
    bounds = documents.select("doc_id").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    held = spark.sparkContext.broadcast(np.unique(np.array(bounds, np.int64)))

    @arrow_udf("int")
    def part(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(held.value, ids.cast(pa.int64()).fill_null(-(2**63)).to_numpy(zero_copy_only=False), "right")
        return pa.array(own.astype(np.int32))

    table = "parts_" + uuid.uuid4().hex
    dealt = documents.select(part("doc_id").alias("part"), "doc_id", "text").repartition(parts, "part")
    writer = dealt.write.option("path", new_folder(spark, "parts")).option("compression", "zstd")
    writer.bucketBy(parts, "part").saveAsTable(table)
    return spark.table(table), max(1, total // 6 // SLICE_HASHES)


def _slices(hashes: np.ndarray, slices: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)


def cells_of(hashes: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct cells, place in them of each hash); a cell number also tells its slice."""
    cells = _slices(hashes, slices) << np.uint64(_CELL_BITS) | hashes & np.uint64((1 << _CELL_BITS) - 1)
    return np.unique(cells, return_inverse=True)


def by_slice(cells: np.ndarray, slices: int) -> Iterator[tuple[int, np.ndarray]]:
    ends = np.searchsorted(cells, np.arange(slices + 1, dtype=np.uint64) << np.uint64(_CELL_BITS))
    for s in range(slices):
        if ends[s] < ends[s + 1]:
            yield s, cells[ends[s] : ends[s + 1]] & np.uint64((1 << _CELL_BITS) - 1)


def pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as steps, bytes of like weight together, which compresses well."""
    steps = np.diff(numbers.astype(np.uint32), prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _add_up(rows: pa.Table) -> pa.Table:
    counters, cells = np.zeros(1 << _CELL_BITS, np.uint8), rows.column("cells")
    for data in cells:
        own = unpack(data.as_py())
        counters[own] += counters[own] < 255
    counts = pa.array([counters[unpack(data.as_py())].tobytes() for data in cells], pa.binary())
    return pa.table({"slice": rows.column("slice"), "part": rows.column("part"), "counts": counts})


def parts_sharing(parts: DataFrame, slices: int, hashes_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(slice, part, counts): for each part's ``cells_of`` its hashes, in order, in how many parts the cell occurs (255: or more)."""

    def touched(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        found = [(s, part, pack(own)) for s, own in by_slice(cells_of(hashes_of(rows), slices)[0], slices)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"slice": pa.array(columns[0], pa.int32()), "part": pa.array(columns[1], pa.int32()), "cells": pa.array(columns[2], pa.binary())})

    cells = parts.groupBy("part").applyInArrow(touched, _CELLS)
    return cells.groupBy("slice").applyInArrow(_add_up, _COUNTS)


def joined_counts(rows: pa.Table, column: str = "counts") -> np.ndarray:
    """One part's answers from all slices, in the order of its cells."""
    order = np.argsort(rows.column("slice").to_numpy())
    data = rows.column(column).to_pylist()
    return np.frombuffer(b"".join(data[i] for i in order), np.uint8)
