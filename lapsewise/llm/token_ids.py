"""Token ids of many texts, encoding a word once and remembering it.

Tokenizers of the ``tokenizers`` library that split at white space and between letters and marks give a
text the ids of its words one after the other, so a batch is cut before its blanks and
line ends and before marks that follow a letter, and only the words that this process has not met lately are encoded. Texts with longer
runs of white space, which some tokenizers encode as a whole, or with added tokens are encoded in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm.words import mixed, string_buffers

BATCH_BYTES = 2 << 20
KNOWN_WORDS = 1 << 20
TOGETHER = 500
_WHITE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WHOLE = rf"{_WHITE}{{3}}|{_WHITE}{{2}}$"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLANK, _LETTER, _MARK, _FIRST, _SECOND = range(1, 6)
_KINDS = np.zeros(256, np.uint8)
_KINDS[[10, 32]] = _BLANK
_KINDS[[*_CAPITALS.encode(), *_CAPITALS.lower().encode()]] = _LETTER
# An apostrophe may belong to the letters after it.
_KINDS[[b for b in range(33, 127) if b != 39 and not chr(b).isalnum()]] = _MARK
# Letters of two bytes, Latin and Cyrillic. Left out are the second bytes of the signs for times and divided
# and of the capital I with a dot, which in lower case ends with a mark.
_KINDS[[0xC3, 0xC4, 0xC5, 0xD0, 0xD1]] = _FIRST
_KINDS[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB0, 0xB7)]] = _SECOND
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_width(definition: str, end_id: int) -> int:
    """Bytes that hold any id of the vocabulary and ``end_id``: 2 or 4."""
    return 2 if max(end_id, *tokenizer(definition).get_vocab().values()) < 1 << 16 else 4


@lru_cache(maxsize=2)
def tokenizer(definition: str):
    """The tokenizer of a JSON definition, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class KnownWords:
    """Ids of the words of up to 23 bytes met last, KNOWN_WORDS at most.

    A word is three numbers that hold its bytes and length, found by hashing among arrays that take some 60
    bytes for each. When they are full, the half not seen for longest is forgotten.
    """

    def __init__(self, own):
        self.own, self.most, self.time = own, KNOWN_WORDS, 0
        self._clear()

    def _clear(self) -> None:
        self.n, self.ids = 0, np.zeros(0, np.uint32)
        self.words, self.seen = np.empty((self.most, 3), np.uint64), np.empty(self.most, np.int32)
        self.starts, self.counts = np.empty(self.most, np.int32), np.empty(self.most, np.int32)
        self.places = np.full(1 << (2 * self.most - 1).bit_length(), -1, np.int32)

    def look_up(self, words: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where in them those of each word start, how many they are); ``words`` don't repeat and none is empty."""
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.large_string())
        offsets, data = string_buffers(words)
        packed, sizes = _packed(data, offsets), np.diff(offsets)
        found = self._find(packed)
        found[sizes > 23] = -1
        new, self.time = np.flatnonzero(found < 0), self.time + 1
        self.seen[found[found >= 0]] = self.time
        ids, starts, counts = self._encode(words.take(pa.array(new)).to_pylist())
        all_starts, all_counts = self.starts[found].astype(np.int64), self.counts[found].astype(np.int64)
        all_starts[new], all_counts[new] = starts + len(self.ids), counts
        everything = np.concatenate([self.ids, ids])
        short = np.flatnonzero(sizes[new] <= 23)[: self.most // 2]
        self._add(packed[new[short]], gathered(ids, starts[short], counts[short]), counts[short], np.full(len(short), self.time))
        return everything, all_starts, all_counts

    def _find(self, packed: np.ndarray) -> np.ndarray:
        found, at, left = np.full(len(packed), -1), self._first_places(packed), np.arange(len(packed))
        while len(left):
            held = self.places[at[left]]
            same = (held >= 0) & (self.words[held] == packed[left]).all(axis=1)
            found[left[same]] = held[same]
            left = left[(held >= 0) & ~same]
            at[left] = (at[left] + 1) % len(self.places)
        return found

    def _first_places(self, packed: np.ndarray) -> np.ndarray:
        hashes = mixed(mixed(mixed(packed[:, 0]) + packed[:, 1]) + packed[:, 2])
        return (hashes % np.uint64(len(self.places))).astype(np.int64)

    def _add(self, packed: np.ndarray, ids: np.ndarray, counts: np.ndarray, seen: np.ndarray) -> None:
        if self.n + len(packed) > self.most:
            late = np.sort(np.argsort(self.seen[: self.n], kind="stable")[self.n - self.most // 2 :])
            old = self.words[late], gathered(self.ids, self.starts[late].astype(np.int64), self.counts[late].astype(np.int64)), self.counts[late], self.seen[late]
            self._clear()
            self._add(*old)
        entries = np.arange(self.n, self.n + len(packed))
        self.words[entries], self.seen[entries], self.counts[entries] = packed, seen, counts
        self.starts[entries] = len(self.ids) + np.cumsum(counts) - counts
        self.ids, self.n = np.concatenate([self.ids, ids]), self.n + len(packed)
        at, left = self._first_places(packed), np.arange(len(packed))
        while len(left):
            free = left[self.places[at[left]] < 0]
            self.places[at[free]] = entries[free]
            left = left[self.places[at[left]] != entries[left]]
            at[left] = (at[left] + 1) % len(self.places)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all ``words``, where in them those of each word start, how many they are)."""
        letters = [i for i, word in enumerate(words) if word[0] in " \n" and word[1:].lower().isalpha()]
        order, ids, counts = [], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(letters) if len(letters) > 1 else 0, TOGETHER):
            # Encoding one text is cheaper than many; a full stop after each word tells its ids from the next one's.
            some = letters[i : i + TOGETHER]
            text = "".join([f"{words[k]}." for k in some])
            found = np.array(self.own.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(found == found[-1])
            if len(stops) == len(some):
                order += some
                ids.append(np.delete(found, stops))
                counts.append(np.diff(stops, prepend=-1) - 1)
        done = set(order)
        others = [i for i in range(len(words)) if i not in done]
        for i in range(0, len(others), TOGETHER):
            encoded = [own.ids for own in self.own.encode_batch_fast([words[k] for k in others[i : i + TOGETHER]], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts.append(np.fromiter(map(len, encoded), np.int64))
        sizes, places = np.concatenate(counts), np.array(order + others, np.int64)
        starts, lengths = np.empty_like(sizes), np.empty_like(sizes)
        starts[places], lengths[places] = np.cumsum(sizes) - sizes, sizes
        return np.concatenate(ids), starts, lengths


def _packed(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first 23 bytes of each word and its length as three numbers."""
    padded = np.concatenate([data[: offsets[-1]], np.zeros(24, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    packed, sizes = np.empty((len(offsets) - 1, 3), np.uint64), np.diff(offsets)
    for i in range(3):
        packed[:, i] = eight[offsets[:-1] + 8 * i] & _FIRST_BYTES[np.clip(sizes - 8 * i, 0, 8 - i // 2)]
    packed[:, 2] |= np.minimum(sizes, 24).astype(np.uint64) << np.uint64(56)
    return packed


@lru_cache(maxsize=2)
def _known_words(definition: str) -> KnownWords:
    return KnownWords(tokenizer(definition))


@lru_cache(maxsize=2)
def _lowers(definition: str) -> bool:
    """Whether the tokenizer makes no difference between A-Z and a-z."""
    normalizer = tokenizer(definition).normalizer
    return normalizer is not None and normalizer.normalize_str(_CAPITALS) == _CAPITALS.lower()


def gathered(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``ids[starts[i]:starts[i] + lengths[i]]`` one after the other."""
    places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    places += np.arange(len(places))
    return ids[places]


def encode_batch(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all ``texts``, number of ids of each); ``texts`` are large strings without nulls."""
    own = tokenizer(definition)
    whole = pc.match_substring_regex(texts, _WHOLE)
    for added in own.get_added_tokens_decoder().values():
        whole = pc.or_(whole, pc.match_substring(texts, added.content))
    offsets, data = string_buffers(pc.if_else(whole, " ", texts))
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    kinds = _KINDS[data]
    begins = kinds == _BLANK
    letters = kinds == _LETTER
    letters[1:] |= (kinds[1:] == _SECOND) & (kinds[:-1] == _FIRST)
    begins[1:] |= (kinds[1:] == _MARK) & letters[:-1]
    begins[offsets[offsets < len(data)]] = True
    begins = np.flatnonzero(begins)
    data = _LOWER[data] if _lowers(definition) else data
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data)).dictionary_encode()
    ids, starts, counts = _known_words(definition).look_up(words.dictionary)
    index, ends = words.indices.to_numpy().astype(np.int64), np.searchsorted(begins, offsets)
    entire = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if len(entire):
        encoded = [e.ids for e in own.encode_batch([texts[int(i)].as_py() for i in entire], add_special_tokens=False)]
        index[ends[entire]] = len(counts) + np.arange(len(entire))
        sizes = np.array([len(e) for e in encoded], np.int64)
        starts = np.concatenate([starts, len(ids) + np.cumsum(sizes) - sizes])
        counts = np.concatenate([counts, sizes])
        ids = np.concatenate([ids, *(np.array(e, np.uint32) for e in encoded)])
    lengths = counts[index]
    return gathered(ids, starts[index], lengths), np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends])


def encode_texts(definition: str, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, ids before each row and in all) for runs of rows; ``end_id`` follows each text, null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy()) if len(texts) else np.zeros(0)
    row = 0
    while row < len(texts):
        done = sizes[row - 1] if row else 0
        end = min(len(texts), max(row + 1, int(np.searchsorted(sizes, done + BATCH_BYTES, "right"))))
        ids, counts = encode_batch(definition, texts.slice(row, end - row))
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, np.cumsum(counts), end_id)
        yield row, ids, np.concatenate([[0], np.cumsum(counts + 1)])
        row = end
