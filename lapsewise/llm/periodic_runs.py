"""Stretches of text in which the same words come round again and again.

A run is a stretch of consecutive words that repeats with a smallest period, as long as
it can be. Where the words from some place on stood ``lag`` words earlier as well,
that place has a cell on the diagonal of this lag. Cells that follow one another add up to
a match, and a diagonal that ends after a match of sufficient length is a run.

Only the latest earlier occurrence makes a cell, and occurrences are those of windows of words: 16
words for periods up to 16, and twice as many for each doubling of the period. A window at least as
long as the period last occurred exactly one period before, so each run lies on one diagonal, and
even a text of a single word repeated has one cell for each word and window size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lapsewise.llm.words import Words, joined_words, mixed, split_words

LEAST_WORDS = 24
LEAST_REPEATS = 3
_WINDOW = 16
_FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"


def _cells(words: Words, at: np.ndarray, row: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of the windows starting at ``at`` that occurred earlier in their row."""
    keys = mixed(words.sequences(at, at + window) + row.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, earlier = at[order[1:][same]], at[order[:-1][same]]
    by_place = np.argsort(later)
    return later[by_place], (later - earlier)[by_place]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period; starts count through all rows."""
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = words.first[1:][row] - np.arange(len(row))
    found, window, open_rows = [np.zeros((3, 0), np.int64)], _WINDOW, np.ones(len(counts), bool)
    while True:
        at = np.flatnonzero((left >= window) & open_rows[row])
        if not len(at):
            break
        place, lag = _cells(words, at, row[at], window)
        # A longer period has a longer match, so its rows also repeat a window of this size.
        open_rows[:] = False
        open_rows[row[place]] = True
        own = (lag <= window) & (lag > (0 if window == _WINDOW else window // 2))
        place, lag = place[own], lag[own]
        begins = np.ones(len(place), bool)
        begins[1:] = (np.diff(place) != 1) | (np.diff(lag) != 0)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(place))[: len(first)] - 1
        period, start = lag[first], place[first] - lag[first]
        length = place[last] + window - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([start[long], length[long], period[long]]))
        window *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _described(words: Words) -> pa.Array:
    start, length, period = find_runs(words)
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    bounds = np.searchsorted(start, words.first).astype(np.int32)
    own = start - words.first[np.searchsorted(words.first, start, "right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], ["start", "length", "period"])
    texts = joined_words(words, np.cumsum(cover[:-1]) == 0)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), runs), texts], ["runs", "text"])


def _found(texts: pa.Array) -> pa.Array:
    parts = [_described(words) for _, words in split_words(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
        ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("text", pa.string())]))


def with_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row, replacing columns of these names.

    ``runs`` lists start (word number from 0), length and period of each stretch of at least
    LEAST_WORDS words that repeats LEAST_REPEATS times or more, by start and period. ``collapsed``
    is the text without the repeats: of each run only the first period stays, and words are
    joined by single blanks. A null text, like an empty one, has no runs and collapses to an
    empty text. Rows don't affect one another, so repeated rows and ids need no care.
    """
    found = documents.withColumn("_found", arrow_udf(_found, _FOUND)("text"))
    others = [c for c in documents.columns if c not in ("runs", "collapsed")]
    return found.select(*others, F.col("_found.runs").alias("runs"), F.col("_found.text").alias("collapsed"))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the run of most repeats, and digests of all runs and of the collapsed text."""
    runs = with_runs(documents.select("doc_id", "text"))
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = runs.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), more))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
