"""Token ids in binary shard files, found by document key through a minimal perfect hash.

A shard file is nothing but ids, little-endian, 2 bytes each if the vocabulary allows, else
4; documents follow one another in ascending order of their id. The index is a table
with a row for each bucket of keys: a minimal perfect hash that gives every key of the bucket
a slot of its own, and for each slot a fingerprint of the key, shard, offset and
length. A lookup takes a few array accesses whatever the size of the corpus, and a key
that is not in the corpus is told by its fingerprint.

The folder for shards must be one that pyarrow's file systems reach from every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.token_ids import encode_texts, id_width, tokenizer_path
from lapsewise.llm.words import mixed
from lapsewise.llm.workspace import kept, new_folder

SHARD_BYTES = 24 << 20
BUCKET_KEYS = 50_000
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
_ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("tokens", "<i8")])
_WRITTEN = "doc_id long, copy int, shard int, file string, offset long, n_tokens long"
_LEVELS = 48


def _open_folder(path: str):
    return pa.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pa.fs.LocalFileSystem(), path)


def write_shards(documents: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> DataFrame:
    """Encode and write every text; returns where each document lies, a row for each.

    ``copy`` numbers the rows of one doc_id from 0. Files of tasks that failed stay unused.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_BYTES))
    width = id_width(definition, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        written, last, copy = 0, (), 0
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                keys = batch.column("doc_id").to_pylist()
                for row, ids, ends in encode_texts(definition, batch.column("text"), end_id):
                    out.write(ids.astype(f"<u{width}").tobytes())
                    own, copies = keys[row : row + len(ends) - 1], []
                    for key in own:
                        copy = copy + 1 if last == (key,) else 0
                        last = (key,)
                        copies.append(copy)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, pa.int64()), "copy": pa.array(copies, pa.int32()), "shard": pa.array([shard] * len(own), pa.int32()),
                        "file": [name] * len(own), "offset": written + ends[:-1], "n_tokens": np.diff(ends),
                    })
                    written += int(ends[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    return kept(ordered.mapInArrow(write, _WRITTEN), "shard-entries")


def perfect_hash(hashes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """(bit array of each level, slot of each hash): slots are 0 to len(hashes) - 1, each used once.

    At each level, hashes that fall on a bit alone own it and the others go on to the next.
    Equal hashes never part; what is left after the last level takes the last slots.
    """
    levels, slots, left, used = [], np.empty(len(hashes), np.int64), np.arange(len(hashes)), 0
    while len(left) and len(levels) < _LEVELS:
        size = max(64, 2 * len(left))
        at = (mixed(hashes[left] + np.uint64(len(levels))) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        own = alone[at]
        slots[left[own]] = used + np.cumsum(alone)[at[own]] - 1
        used += int(alone.sum())
        levels.append(alone)
        left = left[~own]
    slots[left] = used + np.arange(len(left))
    return levels, slots


def slots_of(levels: list[np.ndarray], hashes: np.ndarray, fingerprints: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """The slot of each hash, -1 where the fingerprint stored there is another."""
    found, left, used = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for number, alone in enumerate(levels):
        at = (mixed(hashes[left] + np.uint64(number)) % np.uint64(len(alone))).astype(np.int64)
        own = alone[at]
        found[left[own]] = used + np.cumsum(alone)[at[own]] - 1
        used += int(alone.sum())
        left = left[~own]
    for i in left:
        rest = np.flatnonzero(stored[used:] == fingerprints[i])
        found[i] = used + rest[0] if len(rest) else -1
    known = found >= 0
    known[known] = stored[found[known]] == fingerprints[known]
    return np.where(known, found, -1)


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Adds bucket, hash and fingerprint of (doc_id, copy)."""
    hashed = F.xxhash64("doc_id", "copy")
    other = F.xxhash64(F.lit(1), "copy", "doc_id").bitwiseAND(F.lit(2**32 - 1))
    return keys.withColumn("hash", hashed).withColumn("fingerprint", other).withColumn("bucket", F.pmod(F.xxhash64("hash"), F.lit(buckets)))


def build_index(entries: DataFrame) -> tuple[DataFrame, int]:
    """(index table with a row for each bucket, number of buckets)."""
    buckets = max(1, -(-entries.count() // BUCKET_KEYS))

    def build(rows: pa.Table) -> pa.Table:
        levels, slots = perfect_hash(rows.column("hash").to_numpy().view(np.uint64))
        stored = np.empty(len(slots), _ENTRY)
        for field, column in (("fingerprint", "fingerprint"), ("shard", "shard"), ("offset", "offset"), ("tokens", "n_tokens")):
            stored[field][slots] = rows.column(column).to_numpy()
        return pa.table({
            "bucket": rows.column("bucket").slice(0, 1), "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
            "bits": [np.packbits(np.concatenate(levels)).tobytes()], "entries": [stored.tobytes()],
        })

    index = _hashed(entries, buckets).groupBy("bucket").applyInArrow(build, "bucket long, sizes array<long>, bits binary, entries binary")
    return kept(index, "key-index"), buckets


def find_documents(keys: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """doc_id, copy, shard, offset and n_tokens of the keys (doc_id, copy) that the index knows."""

    def find(wanted: pa.Table, own: pa.Table) -> pa.Table:
        places = np.zeros(0, np.int64)
        stored = np.zeros(0, _ENTRY)
        if own.num_rows and wanted.num_rows:
            sizes = own.column("sizes")[0].as_py()
            bits = np.unpackbits(np.frombuffer(own.column("bits")[0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
            stored = np.frombuffer(own.column("entries")[0].as_py(), _ENTRY)
            hashes, prints = wanted.column("hash").to_numpy().view(np.uint64), wanted.column("fingerprint").to_numpy()
            places = slots_of(np.split(bits, np.cumsum(sizes)[:-1]), hashes, prints, stored["fingerprint"])
        known = np.flatnonzero(places >= 0)
        found, wanted = stored[places[known]], wanted.take(pa.array(known))
        return pa.table({"doc_id": wanted.column("doc_id"), "copy": wanted.column("copy"), "shard": found["shard"], "offset": found["offset"], "n_tokens": found["tokens"]})

    schema = "doc_id long, copy int, shard int, offset long, n_tokens long"
    return _hashed(keys, buckets).groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(find, schema)


def read_documents(found: DataFrame, files: DataFrame, folder: str, width: int) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) to rows of ``find_documents``; ``files`` names each shard's file."""

    def read(rows: pa.Table) -> pa.Table:
        system, root = _open_folder(folder)
        rows, ids = rows.sort_by("offset"), []
        with system.open_input_file(f"{root}/{rows.column('file')[0].as_py()}") as source:
            for offset, tokens in zip(rows.column("offset").to_pylist(), rows.column("n_tokens").to_pylist()):
                ids.append(np.frombuffer(source.read_at(tokens * width, offset * width), f"<u{width}").astype("<u4").tobytes())
        return rows.append_column("ids", pa.array(ids, pa.binary()))

    named = found.join(files.select("shard", "file"), "shard")
    ordered = named.select("doc_id", "copy", "shard", "offset", "n_tokens", "file")
    return ordered.groupBy("shard").applyInArrow(read, "doc_id long, copy int, shard int, offset long, n_tokens long, file string, ids binary")


def stored_documents(documents: DataFrame, vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids of every document, read back from new shards by key.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file. A null text is empty; every
    document ends with ``end_id``. Rows that share an id, or have none, are stored one after another.
    """
    with open(vocabulary or tokenizer_path(VOCABULARY), encoding="utf-8") as source:
        definition = source.read()
    width = id_width(definition, end_id)
    folder = new_folder(documents.sparkSession, "shards")
    entries = write_shards(documents, folder, definition, end_id)
    index, buckets = build_index(entries)
    before = Window.partitionBy().orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = entries.groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"))
    files = files.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    keys = documents.groupBy("doc_id").count().select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy"))
    found = read_documents(find_documents(keys, index, buckets), files, folder, width)
    return found.join(files.select("shard", "base"), "shard").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


def stored_report(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of every document."""
    return stored_documents(documents).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
