"""Document quality by logistic regression over hashed word n-grams.

Features are runs of one and two words, and runs of one to three word shapes
(letter case, digits, final punctuation, repeat of the word before), hashed to a
fixed number of weights. Counts enter as logarithms scaled to unit length. The
weights are learned with follow-the-regularised-leader updates on a bounded
sample of labelled documents; every document is then scored with one sparse dot
product over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lapsewise.llm.words import Words, mixed, split_words

WEIGHTS = 1 << 20
SAMPLE_ROWS = 6000
ACCEPTED = 0.7

_UPPER, _LOWER, _DIGIT = (np.zeros(256, np.int64) for _ in range(3))
_UPPER[65:91] = _LOWER[97:123] = _DIGIT[48:58] = 1
_MARK = np.arange(256)
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = _MARK[128:] = 0


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _shapes(words: Words) -> np.ndarray:
    """A small number for what each word looks like, whatever its letters are."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    def some(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[words.data])])
        return (sums[words.ends] > sums[words.starts]).astype(np.int64)

    last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, words.starts)]
    repeats = np.zeros(len(last), np.int64)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats[words.first[:-1][words.first[:-1] < len(last)]] = 0
    doubled = ((last == before) & (words.ends - words.starts > 1)).astype(np.int64)
    code = some(_UPPER) | some(_LOWER) << 1 | some(_DIGIT) << 2 | repeats << 3 | doubled << 4 | _MARK[last] << 5
    return mixed(code.astype(np.uint64) + np.uint64(1))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, weight index, value) of all features, sorted by row."""
    shapes = Words(words.data, words.offsets, words.starts, words.ends, words.first, _shapes(words))
    rows, keys = [], []
    for kind, source, size in ((1, words, 1), (2, words, 2), (3, shapes, 1), (4, shapes, 2), (5, shapes, 3)):
        at, hashes = source.windows(size)
        rows.append(np.searchsorted(words.first, at, "right") - 1)
        keys.append(mixed(hashes + np.uint64(kind)) % np.uint64(WEIGHTS))
    both = np.concatenate(rows).astype(np.uint64) * np.uint64(WEIGHTS) + np.concatenate(keys)
    both, counts = np.unique(both, return_counts=True)
    row, key = (both // np.uint64(WEIGHTS)).astype(np.int64), (both % np.uint64(WEIGHTS)).astype(np.int64)
    values = np.log1p(counts)
    norms = np.sqrt(np.bincount(row, values**2, minlength=len(words.first) - 1))
    return row, key, values / norms[row]


def _sampled_features(batches):
    for batch in batches:
        for start, words in split_words(batch.column("text")):
            row, key, value = _features(words)
            cuts = np.searchsorted(row, np.arange(len(words.first)))
            spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label").slice(start, len(spans)),
                "keys": pa.array([key[s].astype(np.int32).tobytes() for s in spans], pa.binary()),
                "values": pa.array([value[s].astype(np.float32).tobytes() for s in spans], pa.binary()),
            })


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and label (0 or 1). Null ids and labels are ignored, and
    an id labelled more than once counts with its lowest label. Without any label
    nothing speaks against a document, and all score close to 1.
    """
    one = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")
    sample = texts.mapInArrow(_sampled_features, "label int, keys binary, values binary").toArrow()
    return _follow_the_leader(sample)


def _follow_the_leader(sample: pa.Table, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-3, passes: int = 4) -> QualityModel:
    if not sample.num_rows:
        return QualityModel(np.zeros(WEIGHTS, np.float32), 20.0)
    # Rows come in any order; sorted by what is in them, equal samples give equal models.
    sample = sample.take(pc.sort_indices(sample, [(c, "ascending") for c in ("keys", "values", "label")])).combine_chunks()
    labels = sample.column("label").to_pylist()
    numbers = lambda column, row, kind: np.frombuffer(sample.column(column)[row].as_buffer(), kind)
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(keys) -> np.ndarray:
        own = z[keys]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((1.0 + np.sqrt(n[keys])) / rate + l2))

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            keys, values = np.append(numbers("keys", i, np.int32), WEIGHTS), np.append(numbers("values", i, np.float32), 1.0)
            w = weights(keys)
            gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ values, -35, 35))) - labels[i]) * values
            squares = gradient**2
            z[keys] += gradient - (np.sqrt(n[keys] + squares) - np.sqrt(n[keys])) / rate * w
            n[keys] += squares
    learned = np.concatenate([weights(slice(i, i + 65536)).astype(np.float32) for i in range(0, WEIGHTS + 1, 65536)])
    return QualityModel(learned[:-1], float(learned[-1]))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better), replacing a column of that name; a null or empty text scores by the bias alone."""
    held = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = np.full(len(texts), held.value.bias)
        for start, words in split_words(texts):
            row, key, value = _features(words)
            sums[start : start + len(words.first) - 1] += np.bincount(row, held.value.weights[key] * value, minlength=len(words.first) - 1)
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(sums, -35, 35))))

    return documents.withColumn("score", score("text"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the ids whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ACCEPTED on) of every row of ``documents``.

    ``labels`` has doc_id and quality; held-out labels are never learned from.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = with_quality(documents.select("doc_id", "text"), train(documents, known))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
