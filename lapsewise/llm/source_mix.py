"""A training mix that draws on each source in proportion to a target weight.

Every source is one long stream of words, cut into blocks of fixed length. The
output is a row of shards with a fixed number of block slots; how many slots of a
shard go to which source is a multinomial draw. A source's slots, counted through
all shards, pass through a pseudorandom permutation of its block numbers, so a
source is used up once before any block repeats, and blocks are found by a join
on their number. What the draws leave short of a target fills a last shard, and
draws beyond it are void, so each source meets its target to within a block.

All steps are built-in DataFrame functions. Only the list of sources with their
sizes passes through the driver, never anything per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.workspace import kept

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 16
PART_DOCUMENTS = 1000
TASK_SLOTS = 100_000
_SOURCES = "number int, source string, source_size long, target double, blocks long, slots long"
_ROUNDS = 8


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` of the sum of sizes by them. No target exceeds ``most_repeats`` times its
    source's size; what that cuts off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    for s in sorted(order, key=lambda s: most_repeats * sizes[s] / weight[s]):
        own = left * weight[s] / sum(w for x, w in weight.items() if x not in targets)
        targets[s] = min(own, float(most_repeats * sizes[s]))
        left -= targets[s]
    return targets


def _sources(placed: DataFrame, weights, share, most_repeats, block_words: int) -> DataFrame:
    rows = placed.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in rows}
    targets = source_targets(sizes, weights, share, most_repeats)
    table = []
    for number, (source, target) in enumerate(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or ""))):
        blocks = -(-sizes[source] // block_words)
        slots = round(target * blocks / sizes[source]) if blocks else 0
        table.append((number, source, sizes[source], target, blocks, slots))
    return placed.sparkSession.createDataFrame(table, _SOURCES)


def _placed(documents: DataFrame) -> DataFrame:
    """Add ``size`` and ``start``, the words of the source before the document.

    A source is summed in parts picked by a hash and then over its parts, so one
    that holds most documents is not sorted in a single task.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.when(text == "", 0).otherwise(F.size(F.split(text, r"[\x20\x09-\x0D]+")))
    parts = max(1, documents.count() // PART_DOCUMENTS)
    sized = documents.select("doc_id", "source", words.cast("long").alias("size"), F.xxhash64("text").alias("tie"))
    sized = kept(sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(parts))), "document-sizes")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sums = sums.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    own = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = own.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return kept(joined.select("doc_id", "source", "tie", "size", (F.col("base") + F.col("within")).alias("start")), "document-places")


def _permuted(at: Column, blocks: Column, key: Column) -> Column:
    """The position ``at`` under a permutation of 0 to blocks - 1, another one for each ``key``.

    In every round, pairs of positions swap or stay by a coin of their own, which
    permutes any number of blocks without a search for a free one.
    """
    def turn(position: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, r) % blocks - position, blocks)
        return F.when(F.xxhash64(key, r, F.greatest(position, partner)) % 2 == 0, partner).otherwise(position)

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), at, turn)


def _drawn_blocks(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """(shard, number, pass, block) of every slot of the mix."""
    spark = sources.sparkSession
    rows = sources.orderBy("number").collect()
    total = sum(r["slots"] for r in rows)
    shards = -(-total // shard_blocks)
    ends, reached = [], 0
    for r in rows:
        ends.append(reached := reached + r["slots"])
    bounds = F.array(*map(F.lit, ends)).cast("array<bigint>")
    pick = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1)))
    drawn = spark.range(total).select((F.col("id") / shard_blocks).cast("long").alias("shard"), F.size(F.filter(bounds, lambda e: e <= pick)).alias("number"))
    counts = drawn.groupBy("shard", "number").count()
    last = sources.select(F.lit(shards).cast("long").alias("shard"), "number", F.col("slots").alias("count"))
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.union(last).withColumn("from", F.coalesce(F.sum("count").over(before), F.lit(0))).join(F.broadcast(sources), "number")
    spans = spans.withColumn("to", F.least(F.col("from") + F.col("count"), "slots")).where("from < to")
    # Few rows here become many: a number of its own keeps them from being merged into one task.
    spans = spans.repartition(-(-total // TASK_SLOTS) + 1, "shard", "number")
    slots = spans.select("shard", "number", "blocks", F.explode(F.sequence("from", F.col("to") - 1)).alias("index"))
    passed = slots.withColumn("pass", F.expr("index div blocks"))
    block = _permuted(F.col("index") % F.col("blocks"), F.col("blocks"), F.xxhash64("number", "pass"))
    return passed.select("shard", "number", "pass", block.alias("block"))


def mixed_spans(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix as (spans, places, sources).

    ``spans`` has one row for each document's share of each block drawn: shard, pass,
    number, start (these two name the document in ``places``), from_word and to_word in the
    document. ``places`` has doc_id, source, tie (hash of the text), size in words and
    start of every document, ``sources`` the size and target of every source. Documents
    without words lie in no span. A null source is a source like others.
    """
    places = _placed(documents)
    sources = _sources(places, weights, share, most_repeats, block_words)
    drawn = _drawn_blocks(sources, shard_blocks, seed)
    numbered = places.where("size > 0").join(F.broadcast(sources.select("number", F.col("source").alias("of"))), F.col("source").eqNullSafe(F.col("of")))
    covered = numbered.select("number", "start", "size", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))).alias("block"))
    covered = covered.select(
        "number", "start", "block",
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("from_word"),
        F.least((F.col("block") + 1) * block_words - F.col("start"), "size").alias("to_word"),
    )
    # Spark sizes the slots drawn by the few rows they come from, and would broadcast them.
    return covered.join(drawn.hint("merge"), ["number", "block"]), places, sources


def mix_report(documents: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix, repeats counted) of every document."""
    spans, places, sources = mixed_spans(documents, **options)
    taken = spans.groupBy("number", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    sources = sources.select("number", F.col("source").alias("of"), "source_size", "target")
    known = places.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).withColumn("key", F.when(F.col("size") > 0, F.col("start")))
    taken = taken.select(F.col("number").alias("n"), F.col("start").alias("s"), "taken")
    out = known.join(taken, (F.col("number") == F.col("n")) & (F.col("key") == F.col("s")), "left")
    return out.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as rows like those of ``documents``, one for each run of adjacent words that a pass took of a document.

    A document taken whole keeps its text unchanged; of others, the words taken stay with
    the white space behind them. Words on both sides of a gap are never joined into one
    text. Documents without words are left out.
    """
    spans, places, _ = mixed_spans(documents, **options)
    runs = spans.groupBy("number", "start", "pass").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("runs"), F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    sources = places.select("source").distinct().withColumn("number", F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))) - 1)
    named = places.join(F.broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    parts = named.join(runs, ["number", "start"]).where("size > 0")
    same = Window.partitionBy("doc_id", "source", "tie", "pass").orderBy("start")
    parts = parts.select("doc_id", "source", "tie", "size", "taken", "runs", "pass", F.row_number().over(same).alias("copy"))
    texts = documents.withColumn("tie", F.xxhash64("text"))
    texts = texts.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "source", "tie").orderBy(F.lit(1))))
    parts = parts.select(*(F.col(c).alias(f"mix_{c}") for c in parts.columns))
    words = F.split(F.ltrim("text", F.lit(" \t\n\x0b\f\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # Blocks that touch make one run: it starts where no block ended, and ends where none starts.
    starts = F.filter("mix_runs", lambda r, i: ~F.get("mix_runs", i - 1)["to_word"].eqNullSafe(r["from_word"]))
    ends = F.filter("mix_runs", lambda r, i: ~F.get("mix_runs", i + 1)["from_word"].eqNullSafe(r["to_word"]))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct((a["from_word"] + 1).cast("int").alias("first"), (b["to_word"] - a["from_word"]).cast("int").alias("length")))
    # An array around the words has them split once, not for each run.
    cut = F.flatten(F.transform(F.array(words), lambda w: F.transform(runs, lambda r: F.array_join(F.slice(w, r["first"], r["length"]), ""))))
    match = F.col("doc_id").eqNullSafe(F.col("mix_doc_id")) & F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("tie") == F.col("mix_tie")) & (F.col("copy") == F.col("mix_copy"))
    pieces = F.explode(F.when(F.col("mix_taken") == F.col("mix_size"), F.array("text")).otherwise(cut))
    return texts.join(parts, match).select(*(pieces.alias(c) if c == "text" else F.col(c) for c in documents.columns))
