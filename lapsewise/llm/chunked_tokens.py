"""Byte-pair encoding of texts that share passages, and its way back.

Texts are cut into chunks where a rolling hash of the last bytes says so. Such cuts depend on
nothing but the bytes around them, so a passage that several documents share falls into the same chunks
in each, and every distinct chunk of a batch is encoded once. A cut may lie inside a word, where
the ids of the two chunks are not those of the whole text. There, the stretch between the nearest
places at which the text falls apart into words in any case is encoded anew and replaces
what the chunks had for it; the stretch grows until both chunks have an id that ends exactly at its edges.

Nothing is shuffled: chunks are shared among the documents of a batch, words
among those that a process met lately, which costs less than to send texts between tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lapsewise.llm.token_ids import encode_batch, gathered, tokenizer, tokenizer_path
from lapsewise.llm.words import mixed, string_buffers
from lapsewise.llm.workspace import kept

VOCABULARY = "byte_bpe_50k.json"
# Hashing needs several arrays of eight bytes for each byte of a batch.
BATCH_BYTES = 1 << 20
CHUNK_BYTES = 512
_ROLLING_BYTES = 16
_FACTOR = 0x9E3779B97F4A7C15
_ROLLING = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _bytes_of_ids(definition: str) -> list[bytes]:
    """What each id stands for. Vocabularies of bytes write printable Latin-1 as it is and the other bytes from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    own = tokenizer(definition)
    vocabulary, added = own.get_vocab(), own.get_added_tokens_decoder()
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        found[number] = token.encode() if number in added else bytes(byte_of[c] for c in token)
    return found


@lru_cache(maxsize=2)
def _sizes_of_ids(definition: str) -> np.ndarray:
    return np.array([len(b) for b in _bytes_of_ids(definition)], np.int64)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places before which a chunk ends: about one in CHUNK_BYTES, never inside a character."""
    if len(data) <= _ROLLING_BYTES:
        return np.zeros(0, np.int64)
    rolling, width, factor = _ROLLING[data], 1, _FACTOR
    while width < _ROLLING_BYTES:
        rolling = rolling[:-width] * np.uint64(factor) + rolling[width:]
        width, factor = 2 * width, factor**2 % 2**64
    at = np.flatnonzero(mixed(rolling[:-1]) % np.uint64(CHUNK_BYTES) == 0) + _ROLLING_BYTES
    return at[data[at] & 0xC0 != 0x80]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks single blanks between characters that are surely no white space: no id spans the place before them.

    Of characters beyond ASCII only those of two bytes from U+00C0 on are told from white space.
    """
    sure = (data > 32) & (data < 127)
    two = (data >= 0xC3) & (data < 0xE0)
    ends, begins = sure.copy(), sure | two
    ends[1:] |= two[:-1]
    found = np.zeros(len(data) + 1, bool)
    found[1:-2] = (data[1:-1] == 32) & ends[:-2] & begins[2:]
    return found


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(gathered(data, starts, ends - starts)))


def encode_chunked(definition: str, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, number of ids of each); text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    ends_text, cut = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    ends_text[offsets] = True
    cut[_cuts(data)] = True
    joins, cuts = np.flatnonzero(cut & ~ends_text), np.flatnonzero(cut | ends_text)
    chunks = _strings(data, cuts[:-1], cuts[1:]).dictionary_encode()
    ids, _ = encode_batch(definition, chunks.dictionary)
    sizes, own = pc.binary_length(chunks.dictionary).to_numpy(), chunks.indices.to_numpy()
    # Byte at which each id of the distinct chunks ends, and where each chunk lies among them.
    id_ends = np.concatenate([[0], np.cumsum(_sizes_of_ids(definition)[ids])])
    shift = (np.cumsum(sizes) - sizes)[own] - cuts[:-1]

    # The stretch around each join, from edge to edge. An edge where no id of its chunk ends is none.
    may_end = (_word_starts(data) & ~cut) | ends_text
    while True:
        edges = np.flatnonzero(may_end)
        after = np.searchsorted(edges, joins)
        after = after[np.diff(after, prepend=-1) > 0]
        low, high = edges[after - 1], edges[after]
        chosen = np.concatenate([low, high])
        chosen = chosen[~ends_text[chosen]]
        moved = chosen + shift[np.searchsorted(cuts, chosen, "right") - 1]
        wrong = chosen[id_ends[np.searchsorted(id_ends, moved)] != moved]
        if not len(wrong):
            break
        may_end[wrong] = False
    again, counts = encode_batch(definition, _strings(data, low, high))

    # What lies between two repaired stretches is inside one chunk.
    ends_text[low] = ends_text[high] = True
    bounds = np.flatnonzero(ends_text)
    begin, end = bounds[:-1], bounds[1:]
    moved = shift[np.searchsorted(cuts, begin, "right") - 1]
    first, last = np.searchsorted(id_ends, begin + moved), np.searchsorted(id_ends, end + moved)
    repaired = np.searchsorted(begin, low)
    first[repaired] = len(ids) + np.cumsum(counts) - counts
    last[repaired] = first[repaired] + counts
    totals = np.concatenate([[0], np.cumsum(last - first)])
    return gathered(np.concatenate([ids, again]), first, last - first), np.diff(totals[np.searchsorted(bounds, offsets)])


def _batches(sizes: np.ndarray, most: int):
    """(first, end) of runs of rows that hold about ``most`` bytes, one row at least."""
    reached, row = np.cumsum(sizes), 0
    while row < len(sizes):
        done = reached[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(reached, done + most, "right")))
        yield row, end
        row = end


def _definition(vocabulary: str | None) -> str:
    with open(vocabulary or tokenizer_path(VOCABULARY), encoding="utf-8") as source:
        return source.read()


def with_ids(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit numbers) of each text, replacing a column of that name.

    They are those that the ``tokenizers`` library gives the whole text without special tokens around it.
    ``vocabulary`` is the path of its JSON file, of a byte-level vocabulary. A null text counts as empty.
    """
    held = documents.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        offsets, data = string_buffers(texts)
        found = []
        for row, end in _batches(np.diff(offsets), BATCH_BYTES):
            own = offsets[row : end + 1]
            ids, counts = encode_chunked(held.value, own - own[0], data[own[0] : own[-1]])
            pa.default_memory_pool().release_unused()
            ends = np.concatenate([[0], np.cumsum(counts * 4)]).astype(np.int32)
            found.append(pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]))
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    # Spark repeats deterministic functions in each column that builds on them.
    return documents.withColumn("ids", arrow_udf(encode, "binary").asNondeterministic()("text"))


def with_text(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``text``, what ``ids`` stand for, replacing a column of that name; bytes that are no UTF-8 become U+FFFD."""
    held = encoded.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def decode(ids: pa.Array) -> pa.Array:
        meaning = _bytes_of_ids(held.value)
        texts = (b"".join(map(meaning.__getitem__, np.frombuffer(own.as_buffer(), "<u4").tolist())) for own in ids.fill_null(b""))
        return pa.array([text.decode("utf-8", "replace") for text in texts], pa.string())

    return encoded.withColumn("text", arrow_udf(decode, "string")("ids"))


def round_trip_report(documents: DataFrame) -> DataFrame:
    """doc_id, number of ids, and digests of the ids and of the text decoded from them.

    The ids are written in between: a task that encodes and decodes at once holds two Python processes.
    """
    encoded = kept(with_ids(documents.select("doc_id", "text")).drop("text"), "ids")
    return with_text(encoded).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
