"""Documents packed into training sequences by cutting-stock column generation.

What remains of each document after full sequences is a piece to place. A linear
program over the histogram of piece lengths picks patterns, mixes of lengths that fill a
sequence; a knapsack over the program's prices proposes each next pattern. The
patterns, rounded down to whole numbers, are dealt to the pieces by their rank within their
length. Pieces for which no pattern pays are laid end to end and cut where a sequence
ends, so all padding left is what the patterns waste and one last sequence.

Only the histogram, of one row for each length below the sequence length, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lapsewise.llm.token_ids import encode_texts, id_width, tokenizer_path
from lapsewise.llm.workspace import kept

SEQUENCE_TOKENS = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CLASS_TOKENS = 4
CUT_COST = 0.002
ROUNDS = 1500
_TOKENS = "part int, row long, doc_id long, n_tokens long, tail int, rank long, full_before long, ids binary"


def tokenised(documents: DataFrame, definition: str, end_id: int, length: int) -> DataFrame:
    """Ids of every text, of ``id_width`` bytes each, with the task that made them and running counts inside that task."""
    width = id_width(definition, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, full, seen = TaskContext.get().partitionId(), 0, 0, np.zeros(length, np.int64)
        for batch in batches:
            for row, ids, ends in encode_texts(definition, batch.column("text"), end_id):
                sizes = np.diff(ends)
                tails, whole = sizes % length, sizes // length
                order = np.argsort(tails, kind="stable")
                rank = np.empty(len(tails), np.int64)
                rank[order] = np.arange(len(tails)) - np.searchsorted(tails[order], tails[order])
                rank += seen[tails]
                seen += np.bincount(tails, minlength=length)
                data, n = ids.astype(f"<u{width}").tobytes(), len(sizes)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * n, pa.int32()), "row": np.arange(done, done + n), "doc_id": batch.column("doc_id").slice(row, n).cast(pa.int64()),
                    "n_tokens": sizes, "tail": tails.astype(np.int32), "rank": rank, "full_before": full + np.cumsum(whole) - whole,
                    "ids": pa.array([data[width * a : width * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                })
                done, full = done + n, full + int(whole.sum())

    return kept(documents.select("doc_id", "text").mapInArrow(encode, _TOKENS), "tokens")


def _widened(ids: pa.Array) -> pa.Array:
    """Ids of 2 bytes as ids of 4."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())]).astype(np.int32)
    wide = np.frombuffer(b"".join(ids.to_pylist()), "<u2").astype("<u4")
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends * 2), pa.py_buffer(wide)])


def _best_pattern(prices: np.ndarray, lengths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of ``lengths`` (ascending) within ``room`` of highest total price."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for size in range(1, room + 1):
        value[size], n = value[size - 1], int(np.searchsorted(lengths, size, "right"))
        if n:
            sums = value[size - lengths[:n]] + prices[:n]
            best = int(np.argmax(sums))
            if sums[best] > value[size] + 1e-12:
                value[size], last[size] = sums[best], best
    pattern, left = np.zeros(len(lengths)), room
    while left > 0:
        if last[left] < 0:
            left -= 1
        else:
            pattern[last[left]] += 1
            left -= lengths[last[left]]
    return value[room], pattern


def choose_patterns(lengths: np.ndarray, counts: np.ndarray, room: int, rounds: int = ROUNDS) -> list[tuple[int, np.ndarray]]:
    """(times, number of pieces of each length) of the patterns to use, never more pieces than there are.

    A piece outside patterns costs its share of a sequence and CUT_COST, a pattern a whole sequence.
    """
    n = len(lengths)
    alone = lengths / room + CUT_COST
    columns, costs, inverse, amounts = [None] * n, alone.copy(), np.eye(n), counts.astype(float)
    for _ in range(rounds if n else 0):
        prices = costs @ inverse
        worth, entering = _best_pattern(np.maximum(prices, 0), lengths, room)
        gain, cost, column = worth - 1.0, 1.0, entering
        single = int(np.argmax(prices - alone))
        if prices[single] - alone[single] > gain:
            gain, cost, column, entering = prices[single] - alone[single], alone[single], np.eye(n)[single], None
        if gain < 1e-7:
            break
        change = inverse @ column
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1.0), np.inf)
        out = int(np.argmin(ratios))
        if not np.isfinite(ratios[out]):
            break
        pivot = inverse[out] / change[out]
        amounts = np.maximum(amounts - change * ratios[out], 0.0)
        amounts[out] = ratios[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        columns[out], costs[out] = entering, cost
    left, used = counts.astype(np.int64).copy(), []
    for amount, pattern in sorted(((a, c) for a, c in zip(amounts, columns) if c is not None), key=lambda x: -x[0]):
        held = pattern > 0
        times = min(int(amount + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            left -= (times * pattern).astype(np.int64)
            used.append((times, pattern.astype(np.int64)))
    return used


def _plan(histogram: dict[int, int], length: int) -> tuple[list[tuple], list[tuple], int, int]:
    """(lengths, slots, sequences of patterns, sequences of cut pieces).

    lengths: tail, class, rank of its first piece in the class, first rank that is cut, where that lies in the row of cut pieces.
    slots: class, first and end rank, pieces in a sequence, first sequence, place in the sequence.
    """
    classes: dict[int, int] = {}
    base = {}
    for tail in sorted(histogram):
        own = -(-tail // CLASS_TOKENS)
        base[tail] = classes.get(own, 0)
        classes[own] = base[tail] + histogram[tail]
    names = np.array(sorted(classes), np.int64)
    used = choose_patterns(names, np.array([classes[c] for c in names], np.int64), length // CLASS_TOKENS)
    reached, slots, sequence = dict.fromkeys(classes, 0), [], 0
    for times, pattern in used:
        place = 0
        for i in np.flatnonzero(pattern):
            own, pieces = int(names[i]), int(pattern[i])
            slots.append((own, reached[own], reached[own] + times * pieces, pieces, sequence, place))
            reached[own] += times * pieces
            place += pieces
        sequence += times
    lengths, position = [], 0
    for tail in sorted(histogram):
        own = -(-tail // CLASS_TOKENS)
        first = min(max(reached[own] - base[tail], 0), histogram[tail])
        lengths.append((tail, own, base[tail], first, position))
        position += (histogram[tail] - first) * tail
    return lengths, slots, sequence, -(-position // length)


def packed_pieces(documents: DataFrame, vocabulary: str | None = None, end_id: int = END_ID, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents in sequences of at most ``length`` tokens.

    Columns: doc_id, start (ids of the document before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence. A document is its ids
    and ``end_id``; a null text is empty. Each id lies in exactly one piece, and pieces
    leave no gap in a sequence. ``vocabulary`` is the path of a ``tokenizers`` JSON file.
    """
    with open(vocabulary or tokenizer_path(VOCABULARY), encoding="utf-8") as source:
        definition = source.read()
    tokens, width = tokenised(documents, definition, end_id, length), id_width(definition, end_id)
    spark = documents.sparkSession
    slim = tokens.drop("ids")
    counts = slim.groupBy("part", "tail").agg(F.count("*").alias("n"))
    before = lambda w: w.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = kept(counts.withColumn("rank_base", F.coalesce(F.sum("n").over(before(Window.partitionBy("tail"))), F.lit(0))), "length-counts")
    histogram = {r["tail"]: r["n"] for r in offsets.where("tail > 0").groupBy("tail").agg(F.sum("n").alias("n")).collect()}
    lengths, slots, patterned, cut = _plan(histogram, length)
    lengths = spark.createDataFrame(lengths, "tail int, class int, class_base long, first_cut long, cut_base long")
    slots = spark.createDataFrame(slots, "class int, from_rank long, to_rank long, pieces long, first_sequence long, place long")

    ranked = slim.where("tail > 0").join(offsets.drop("n"), ["part", "tail"]).withColumn("rank", F.col("rank") + F.col("rank_base"))
    ranked = ranked.join(F.broadcast(lengths), "tail").select("part", "row", "tail", "rank", "class", "class_base", "first_cut", "cut_base", (F.col("n_tokens") - F.col("tail")).alias("start"))
    in_class = F.col("class_base") + F.col("rank")
    whole = ranked.where("rank < first_cut").withColumn("in_class", in_class).join(F.broadcast(slots), "class").where("in_class >= from_rank and in_class < to_rank")
    whole = whole.withColumn("sequence_id", F.expr("first_sequence + (in_class - from_rank) div pieces")).withColumn("place", F.expr("place + (in_class - from_rank) % pieces"))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("part", "row", "start", F.col("tail").cast("long").alias("length"), "sequence_id", F.coalesce(F.sum("tail").over(earlier), F.lit(0)).alias("offset"))

    laid = ranked.where("rank >= first_cut").withColumn("at", F.expr("cut_base + (rank - first_cut) * tail"))
    laid = laid.withColumn("sequence", F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + tail - 1) div {length}"))))
    laid = laid.withColumn("from", F.greatest("at", F.col("sequence") * length)).withColumn("to", F.least(F.col("at") + F.col("tail"), (F.col("sequence") + 1) * length))
    laid = laid.select("part", "row", (F.col("start") + F.col("from") - F.col("at")).alias("start"), (F.col("to") - F.col("from")).alias("length"),
                       (F.col("sequence") + patterned).alias("sequence_id"), (F.col("from") % length).alias("offset"))

    sums = slim.groupBy("part").agg(F.sum(F.expr(f"n_tokens div {length}")).alias("n"))
    sums = sums.select("part", F.coalesce(F.sum("n").over(before(Window.partitionBy())), F.lit(0)).alias("full_base"))
    full = slim.where(F.col("n_tokens") >= length).join(sums, "part").withColumn("k", F.explode(F.sequence(F.lit(0), F.expr(f"n_tokens div {length} - 1"))))
    full = full.select("part", "row", (F.col("k") * length).alias("start"), F.lit(length).cast("long").alias("length"),
                       (F.col("full_base") + F.col("full_before") + F.col("k") + patterned + cut).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    placed = whole.unionByName(laid).unionByName(full).join(tokens.select("part", "row", "doc_id", "n_tokens", "ids"), ["part", "row"])
    ids = F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int"))
    return placed.select("doc_id", "start", "length", (arrow_udf(_widened, "binary")(ids) if width == 2 else ids).alias("ids"), F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset")


def packing_report(documents: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return packed_pieces(documents).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
