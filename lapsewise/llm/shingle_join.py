"""Documents whose sets of word shingles overlap, found by T-occurrence search.

Two documents can only link if most of their shingles also occur elsewhere; a
sketch over all documents leaves those few out of all texts. They are grouped
by their rarest shingles, of which any two linked documents share one. Within a
group, an inverted list holds the documents of each shingle. For each document
the short lists are merged by counting, the longest are only probed for what the
short ones left, and documents that reach the overlap needed are linked. Copies count
once, and no pair inside a set already known to be connected leaves a task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.blocks import TASK_COLUMNS, in_blocks
from lapsewise.llm.components import connected_components
from lapsewise.llm.parts import cells_of, in_parts, joined_counts, parts_sharing
from lapsewise.llm.words import split_words
from lapsewise.llm.workspace import kept

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BLOCK_DOCUMENTS = 4000
_SETS = "doc_id long, n_shingles long, digest binary, keys binary, rarest array<bigint>"


def _shingles(rows: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of each row, sorted; a text of fewer words is one shingle."""
    all_rows, all_hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, words in split_words(rows.column("text"), lower=True):
        at, hashes = words.windows(size)
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        row = np.concatenate([np.searchsorted(words.first, at, "right") - 1, short])
        hashes = np.concatenate([hashes, words.sequences(words.first[short], words.first[short + 1])])
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        all_rows.append(row[new] + start)
        all_hashes.append(hashes[new])
    return np.concatenate(all_rows), np.concatenate(all_hashes)


def _needed(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id and n_shingles of every document; those that may link also have the digest of their
    set, its shingles that occur elsewhere, and the rarest of these, one of which every partner shares."""
    parts, slices = in_parts(documents.select("doc_id", "text"))
    counts = parts_sharing(parts, slices, lambda rows: _shingles(rows, size)[1])

    def sets(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row, hashes = _shingles(rows, size)
        ends = np.searchsorted(row, np.arange(rows.num_rows + 1))
        digests, keys, rarest = ([None] * rows.num_rows for _ in range(3))
        if len(hashes):
            _, group, here = np.unique(hashes, return_inverse=True, return_counts=True)
            elsewhere = joined_counts(answers)[cells_of(hashes, slices)[1]]
            shared = (elsewhere > 1) | (here[group] > 1)
            sums = np.concatenate([[0], np.cumsum(shared)])
            for i in np.flatnonzero((sums[ends[1:]] - sums[ends[:-1]]) * 100 >= np.maximum(np.diff(ends), 1) * percent):
                own = slice(ends[i], ends[i + 1])
                some, often = hashes[own][shared[own]], elsewhere[own][shared[own]]
                digests[i], keys[i] = hashlib.md5(hashes[own].tobytes()).digest(), some.tobytes()
                order = np.lexsort((some, often))[: len(some) - _needed(ends[i + 1] - ends[i], percent) + 1]
                rarest[i] = some[order].view(np.int64)
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_shingles": np.diff(ends), "digest": pa.array(digests, pa.binary()),
            "keys": pa.array(keys, pa.binary()), "rarest": pa.array(rarest, pa.list_(pa.int64())),
        })

    return parts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(sets, _SETS)


def _search(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect all linked documents of one task."""
    ids, sizes, block = (rows.column(c).to_numpy() for c in ("doc_id", "n_shingles", "block"))
    across = rows.column("low_block")[0].as_py() != rows.column("high_block")[0].as_py()
    sets = [np.frombuffer(k.as_py(), np.uint64) for k in rows.column("keys")]
    lengths = np.array([len(s) for s in sets])
    n, owner = len(sets), np.repeat(np.arange(len(sets)), lengths)
    _, lists, list_sizes = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = np.sort(lists * n + owner)
    members, list_starts = postings % n, np.cumsum(list_sizes) - list_sizes
    ends, root, links = np.cumsum(lengths), np.arange(n), []
    for q in range(n):
        own = lists[ends[q] - lengths[q] : ends[q]]
        own = own[list_sizes[own] > 1]
        needed = _needed(int(sizes[q]), percent)
        if len(own) < needed:
            continue
        own = own[np.argsort(list_sizes[own], kind="stable")]
        n_long = min(needed - 1, int(needed / (0.01 * np.log2(list_sizes[own[-1]]) + 1)))
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        merged = np.concatenate([members[list_starts[x] : list_starts[x] + list_sizes[x]] for x in short])
        found = np.bincount(merged, minlength=n)
        maybe = np.flatnonzero(found[:q] >= needed - n_long)
        maybe = maybe[root[maybe] != root[q]]
        if across:
            maybe = maybe[block[maybe] != block[q]]
        if not len(maybe):
            continue
        wanted = (long * n)[:, None] + maybe
        places = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
        overlap = found[maybe] + (postings[places] == wanted).sum(axis=0)
        for other in maybe[100 * overlap >= percent * (sizes[maybe] + sizes[q] - overlap)]:
            if root[other] != root[q]:
                links.append((ids[q], ids[other]))
                root[root == root[other]] = root[q]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_documents(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable by links) of every document.

    Two documents link when the intersection of their sets of ``size``-word shingles, A-Z in
    lower case, is at least ``percent`` per cent of the union. Texts of fewer words are a single
    shingle; texts without words and rows without an id link with nothing. Rows of one id
    count as one document.
    """
    sets = kept(shingle_sets(documents, size, percent), "shingle-sets")
    open_sets = sets.where("keys is not null and doc_id is not null")
    classes = kept(open_sets.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "copy-classes")
    single = open_sets.join(classes.select(F.col("class_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    rare = single.select("doc_id", F.explode("rarest").alias("key"))
    firsts = rare.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = rare.join(firsts, "key").where("doc_id != first").select("doc_id", "first").distinct()
    groups = connected_components(near).select(F.col("id").alias("doc_id"), F.col("component").alias("near_group"))
    dealt = in_blocks(kept(single.drop("rarest").join(groups, "doc_id"), "near-sets"), "near_group", "doc_id", BLOCK_DOCUMENTS)
    links = dealt.groupBy(*TASK_COLUMNS).applyInArrow(lambda rows: _search(rows, percent), "a long, b long")
    found = connected_components(links).select(F.col("id").alias("class_id"), "component")
    named = classes.join(found, "class_id", "left").select("digest", F.coalesce("component", "class_id").alias("component_id"))
    alone = sets.where("keys is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.unionByName(open_sets.join(named, "digest").select("doc_id", "n_shingles", "component_id"))


def one_of_each(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row of ``documents`` of each group of linked texts: that of the smallest id, null last.

    Every row counts by its id and text: rows equal in both are copies even without words,
    and unlike texts of one id are documents of their own.
    """
    rows = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = linked_documents(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.dropDuplicates(["_row"]).join(first.select("first._row"), "_row", "left_semi").select(*documents.columns)
