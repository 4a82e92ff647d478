"""Removal of passages that repeat an earlier place of the corpus word for word.

Every run of ``window`` words is hashed. A count-min sketch merged from all parts of
the corpus tells which runs may occur in several parts; only those are then
grouped exactly, by 96 bits of hash, to find the first part that has them.
Repeats within a part are found where the part is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.parts import cells_of, in_parts, joined_counts, parts_sharing, _slices
from lapsewise.llm.words import split_words, texts_of
from lapsewise.llm.workspace import kept

WINDOW = 20
_KEY = np.dtype([("low", "<u8"), ("high", "<u4")])
_RESULT = "doc_id long, n_words long, n_removed long, text string"


def _sorted(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending")])


def _windows(rows: pa.Table, window: int, second: bool = False) -> np.ndarray:
    found = [words.windows(window, second)[1] for _, words in split_words(rows.column("text"))]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _first_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places of the first occurrence of each distinct hash, in the order of the hashes; group of each place)."""
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    return first, group


def _suspects(rows: pa.Table, counts: pa.Table, window: int, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of all windows, group of each, places of the first windows that other parts may have)."""
    hashes = _windows(rows, window)
    first, group = _first_places(hashes)
    if not len(hashes):
        return hashes, group, first
    _, cell = cells_of(hashes[first], slices)
    return hashes, group, first[joined_counts(counts)[cell] > 1]


def _earlier(rows: pa.Table) -> pa.Table:
    """Marks the keys of a slice that a smaller part also has."""
    blobs, parts = rows.column("keys").to_pylist(), rows.column("part").to_numpy()
    sizes = [len(b) // _KEY.itemsize for b in blobs]
    keys = np.frombuffer(b"".join(blobs), _KEY)
    low, high, part = keys["low"], keys["high"], np.repeat(parts, sizes)
    order = np.lexsort((part, high, low))
    same = np.zeros(len(order), bool)
    same[1:] = (low[order][1:] == low[order][:-1]) & (high[order][1:] == high[order][:-1])
    earlier = np.empty(len(order), np.uint8)
    earlier[order] = same
    ends = np.cumsum(sizes)
    marks = [earlier[e - n : e].tobytes() for e, n in zip(ends, sizes)]
    return pa.table({"slice": rows.column("slice"), "part": rows.column("part"), "marks": pa.array(marks, pa.binary())})


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and text of every document, without the words that repeat.

    A word goes if some run of ``window`` words that covers it also starts earlier: in a
    document of smaller id, or before it in its own. Runs are judged on the input, not on
    what is left. Kept words are joined by single blanks. Rows with equal ids follow one
    another in an arbitrary order; a null text has no words.
    """
    parts, slices = in_parts(documents)
    counts = kept(parts_sharing(parts, slices, lambda rows: _windows(rows, window)), "window-counts")

    def keys(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _sorted(rows)
        hashes, _, at = _suspects(rows, answers, window, slices)
        found = []
        if len(at):
            own, part = _slices(hashes[at], slices), rows.column("part")[0].as_py()
            key = np.empty(len(at), _KEY)
            key["low"], key["high"] = hashes[at], _windows(rows, window, second=True)[at] >> np.uint64(32)
            found = [(s, part, key[own == s].tobytes()) for s in range(slices)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"slice": pa.array(columns[0], pa.int32()), "part": pa.array(columns[1], pa.int32()), "keys": pa.array(columns[2], pa.binary())})

    asked = parts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(keys, "slice int, part int, keys binary")
    marks = asked.groupBy("slice").applyInArrow(_earlier, "slice int, part int, marks binary")
    answers = kept(counts.select("part", "slice", "counts", F.lit(None).cast("binary").alias("marks")).unionByName(
        marks.select("part", "slice", F.lit(None).cast("binary").alias("counts"), "marks")), "window-marks")

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({c: pa.array([], t) for c, t in (("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()))})
        rows = _sorted(rows)
        counted = answers.filter(answers.column("counts").is_valid())
        hashes, group, at = _suspects(rows, counted, window, slices)
        repeated = np.ones(len(hashes), bool)
        repeated[_first_places(hashes)[0]] = False
        if len(at):
            own, marked = _slices(hashes[at], slices), answers.filter(answers.column("marks").is_valid())
            by_slice = np.argsort(own, kind="stable")
            elsewhere = np.zeros(int(group.max()) + 1, bool)
            elsewhere[group[at[by_slice]]] = joined_counts(marked, "marks").astype(bool)
            repeated |= elsewhere[group]
        return _without(rows, repeated, window)

    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, _RESULT)


def _without(rows: pa.Table, repeated: np.ndarray, window: int) -> pa.Table:
    totals, removed, texts, done = [], [], [], 0
    for _, words in split_words(rows.column("text")):
        at, _ = words.windows(window)
        starts = at[repeated[done : done + len(at)]]
        done += len(at)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + window, -1)
        keep = np.cumsum(cover[:-1]) == 0
        sums = np.concatenate([[0], np.cumsum(keep)])
        n_kept = sums[words.first[1:]] - sums[words.first[:-1]]
        totals.append(np.diff(words.first))
        removed.append(totals[-1] - n_kept)
        document = np.repeat(np.arange(len(n_kept)), totals[-1])
        more = keep & (sums[1:] < sums[words.first[1:]][document])
        data, wanted = words.data.copy(), np.zeros(len(words.data) + 1, np.int64)
        wanted[words.starts[keep]] += 1
        wanted[words.ends[keep]] -= 1
        wanted = np.cumsum(wanted[:-1]) > 0
        data[words.ends[more]] = 32
        wanted[words.ends[more]] = True
        bytes_before = np.concatenate([[0], np.cumsum(wanted)])
        texts.append(texts_of(data[wanted], np.diff(bytes_before[words.offsets])))
    return pa.table({"doc_id": rows.column("doc_id"), "n_words": np.concatenate(totals), "n_removed": np.concatenate(removed), "text": pa.chunked_array(texts)})


def removal_report(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the text left."""
    return without_repeats(documents, window).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
