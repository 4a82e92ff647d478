"""Words of whole texts and hashes of word sequences, computed over Arrow buffers.

A word is a run of bytes other than blank and the control characters 9 to 13.
Hashes are polynomials modulo 2**64 with odd bases: the hash of any run of
bytes or words is a difference of prefix sums times an inverse power, so every
window costs the same few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD1342543DE82EF95, 0xA0761D6478BD642F)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BATCH_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps)
    return known[:n]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _power(pow(base, -1, 2**64), len(values) + 1)[starts]


@dataclass
class Words:
    """Words of some consecutive rows: ``first[i]:first[i + 1]`` are those of row ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int, second: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``size`` words inside one row."""
        n = len(self.starts)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        at = np.flatnonzero(left >= size)
        return at, self.sequences(at, at + size, second)

    def sequences(self, starts: np.ndarray, ends: np.ndarray, second: bool = False) -> np.ndarray:
        """Hashes of the word runs ``starts[i]:ends[i]``; ``second`` gives an independent hash."""
        values = mixed(self.hashes ^ np.uint64(0x5851F42D4C957F2D)) if second else self.hashes
        return mixed(_run_hashes(values, starts, ends, _WORD_BASES[second]))


def string_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of all texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """(first row, words) for runs of rows of about one megabyte; a null text has no words.

    ``lower`` hashes A-Z like a-z.
    """
    offsets, data = string_buffers(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BATCH_BYTES, "right")) - 1)
        end = min(end, rows)
        own = offsets[row : end + 1] - offsets[row]
        yield row, _split(data[offsets[row] : offsets[end]], own, lower)
        row = end


def _split(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = mixed(_run_hashes((_LOWER if lower else _BYTES)[data], starts, ends, _BYTE_BASE))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def texts_of(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings from their joined UTF-8 bytes."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    own = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return own.cast(pa.string())


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The text of each row made of the words that ``keep`` marks, joined by single blanks."""
    kept = np.flatnonzero(keep)
    sizes = words.ends[kept] - words.starts[kept] + 1
    after = np.cumsum(sizes)
    data = np.full(int(after[-1]) if len(kept) else 0, 32, np.uint8)
    places = np.repeat(words.starts[kept] - (after - sizes), sizes)
    places += np.arange(len(data))
    inside = np.ones(len(data), bool)
    inside[after - 1] = False
    data[inside] = words.data[places[inside]]
    # The blank after a row's last word goes.
    bounds = np.searchsorted(kept, words.first)
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    wanted = np.ones(len(data), bool)
    wanted[after[last] - 1] = False
    lengths = np.diff(np.concatenate([[0], after])[bounds])
    return texts_of(data[wanted], lengths - (lengths > 0))
