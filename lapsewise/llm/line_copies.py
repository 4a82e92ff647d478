"""Removal of lines that repeat an earlier line, exactly or but for a few edits.

A line cut into one segment more than the edits allowed keeps a segment whole in every
near copy. So each line is indexed by its segments and its length, and probes the
indexes of its own and slightly smaller lengths with the few substrings that can match.
Lines that meet are verified by the edit distance, computed only for the diagonals that the
edits can reach; a line is done with at its first match, and no pair leaves the join.

All steps are built-in DataFrame functions. Copies of a line are one row before it is
indexed, so a line that most documents hold costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.workspace import kept

EDITS = 2
LEAST_CHARACTERS = 20
LEAST_EQUAL_CHARACTERS = 8
BLOCK_LINES = 2000
FILTER_WORDS = 1 << 20


def _segment(length: Column, number: Column, edits: int) -> tuple[Column, Column]:
    """(start from 0, size) of a segment of a line of ``length`` characters; the last ones take what does not divide."""
    size, longer = F.floor(length / (edits + 1)).cast("int"), length % (edits + 1)
    return size * number + F.greatest(F.lit(0), number - edits - 1 + longer), size + (number >= edits + 1 - longer).cast("int")


def _keys(lines: DataFrame, edits: int) -> DataFrame:
    """(hash, key, indexed) of all keys of (hash, line, length): a line's own segments (indexed), and what may be a segment of others.

    Of two lines of one length that differ by up to three edits, one finds the other without looking to the left.
    The part of the line around each segment is exploded first: substrings are counted out over the whole string,
    and code for all keys of a line at once is too long for the JVM to compile.
    """
    kinds = []
    for number in range(edits + 1):
        wanted = []
        for shorter in range(edits + 1):
            low, high = max(-number, shorter - (edits - number)), min(number, shorter + edits - number)
            if not shorter and edits <= 3:
                low = 0
            wanted += [F.struct(F.lit(shorter).alias("shorter"), F.lit(shift).alias("shift")) for shift in range(low, high + 1)]
        kinds.append(F.array(*wanted))

    def around(number: Column) -> tuple[Column, Column]:
        start, size = _segment(F.col("length"), number, edits)
        return F.greatest(F.lit(0), start - 2 * edits), size + 4 * edits + 2

    regions = [around(F.lit(i)) for i in range(edits + 1)]
    parts = lines.select("hash", "length", F.posexplode(F.array(*(F.substring("line", start + 1, size) for start, size in regions))).alias("number", "part"))
    parts = parts.select("*", F.explode(F.array(*kinds)[F.col("number")]).alias("kind"))
    length = F.col("length") - F.col("kind.shorter")
    start, size = _segment(length, F.col("number"), edits)
    key = F.xxhash64("number", length, F.substring("part", start + F.col("kind.shift") - around(F.col("number"))[0] + 1, size))
    return parts.select("hash", key.alias("key"), ((F.col("kind.shorter") == 0) & (F.col("kind.shift") == 0)).alias("indexed"))


def _lines(documents: DataFrame, least: int) -> DataFrame:
    """(doc_id, tie, no, line, length, hash) of every line long enough; tie tells apart unlike texts of one id."""
    # Exploded as one row first: beside the lines, the hash of the whole text would be computed anew for each line.
    whole = F.explode(F.array(F.struct(F.xxhash64("text").alias("tie"), F.split("text", "\n").alias("lines")))).alias("whole")
    rows = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), whole).select("doc_id", "whole.tie", F.posexplode("whole.lines").alias("no", "line"))
    return rows.withColumn("length", F.length("line")).where(F.col("length") >= least).withColumn("hash", F.xxhash64("line", "length"))


def _likely(rows: DataFrame, wanted: DataFrame, hashed: str) -> DataFrame:
    """``rows`` without most of those whose hash ``wanted`` lacks, by a broadcast table of at most FILTER_WORDS words of 64 bits."""
    word, bit = F.col(hashed).bitwiseAND(FILTER_WORDS - 1), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 58).cast("int"))
    words = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(words), "word").where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def _near_lines(first: DataFrame, edits: int, least: int) -> DataFrame:
    """Hashes of the lines of which an unlike earlier line is a near copy; ``first`` has each line once, with its first place.

    A key that many lines share has them cut into blocks, and each pair of blocks is a join key of its own.
    """
    long = first.where(F.col("length") >= max(least, edits + 1))
    keys = _keys(long, edits)
    met = keys.groupBy("key").agg(F.count("*").alias("n"), F.max("indexed").alias("indexed")).where("n > 1 and indexed")
    met = kept(met.select("key", F.ceil(F.col("n") / BLOCK_LINES).cast("int").alias("blocks")), "shared-keys")
    shared = kept(_likely(keys, met, "key").join(met, "key").distinct(), "line-keys")
    shared = shared.join(_likely(long, shared, "hash"), "hash")
    shared = shared.withColumn("own", F.pmod(F.xxhash64(F.lit(7), "hash"), "blocks").cast("int")).withColumn("across", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    later = shared.select("key", "indexed", "own", "across", "hash", "place", "line")
    earlier = shared.select(F.col("key").alias("met"), F.col("indexed").alias("found"), F.col("across").alias("for"), F.col("own").alias("from"),
                            F.col("hash").alias("other"), F.col("place").alias("before"), F.col("line").alias("text"))
    together = (F.col("key") == F.col("met")) & (F.col("own") == F.col("for")) & (F.col("across") == F.col("from")) & (F.col("indexed") | F.col("found"))
    close = (F.col("before") < F.col("place")) & (F.col("other") != F.col("hash")) & (F.levenshtein("line", "text", edits) >= 0)
    return later.join(earlier, together & close, "left_semi").select("hash").distinct()


def _spared(repeats: DataFrame, documents: DataFrame, copy_share: float) -> DataFrame:
    """``repeats`` without the lines that copies share with the document they copy.

    A document is a copy of the earlier one in which most of its characters first stood, if these are at least ``copy_share`` of its own.
    """
    own, origin = F.struct("place.doc_id", "place.tie"), F.struct("first.doc_id", "first.tie")
    shared = repeats.where(own != origin).groupBy(own.alias("own"), origin.alias("origin")).agg(F.sum("length").alias("shared"))
    most = shared.groupBy("own").agg(F.max(F.struct("shared", "origin")).alias("most"))
    sizes = documents.select(F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.xxhash64("text").alias("tie")).alias("own"), F.length("text").alias("size")).distinct()
    copies = most.join(sizes, "own").where(F.col("most.shared") >= copy_share * F.col("size")).select("own", F.col("most.origin").alias("copied"))
    known = repeats.withColumn("own", own).join(copies, "own", "left")
    return known.where(F.col("copied").isNull() | ((F.col("place") != F.col("first")) & (origin != F.col("copied"))))


def without_line_copies(documents: DataFrame, edits: int = EDITS, least: int = LEAST_CHARACTERS,
                        least_equal: int = LEAST_EQUAL_CHARACTERS, copy_share: float | None = None) -> DataFrame:
    """``documents`` with the text left and the columns n_lines and n_removed, replacing any of these names.

    A line of at least ``least`` characters goes if an earlier one, in a document of smaller id or
    before it in its own, is within ``edits`` edits of it; a line of at least ``least_equal``
    characters goes if an earlier line is equal to it. Lines end at a line feed. A null text stays null and has no lines. Rows without an id come first; rows
    equal in id and text are treated alike.

    With ``copy_share``, a document of which at least that share of the characters first stood in one earlier
    document keeps the lines of that document. It is a copy as a whole, to be dropped as such by a later
    step, which could not tell it any more from the few lines in which it differs.
    """
    sized = () if copy_share is None else ("length",)
    lines = _lines(documents, min(least, least_equal)).select("hash", F.struct("doc_id", "tie", "no").alias("place"), "line", *sized)
    places = kept(lines.drop("line"), "line-places")
    first = kept(lines.groupBy("hash").agg(F.min("place").alias("place"), F.min("line").alias("line"), F.count("*").alias("n")).withColumn("length", F.length("line")), "first-lines")
    near = _near_lines(first, edits, least).withColumn("near", F.lit(True))
    marks = kept(first.select("hash", F.col("place").alias("first"), "n").join(near, "hash", "left").where("near or n > 1").drop("n"), "line-marks")
    gone = places.join(marks, "hash").where("near or place != first")
    gone = (gone if copy_share is None else _spared(gone, documents, copy_share)).select("place.*")
    gone = gone.groupBy("doc_id", "tie").agg(F.collect_set("no").alias("gone")).select(F.col("doc_id").alias("gone_id"), F.col("tie").alias("gone_tie"), "gone")
    match = (F.coalesce("doc_id", F.lit(-(2**63))) == F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_tie"))
    names = [F.col(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("gone", i)), "\n")
    counts = F.coalesce(F.size(lines), F.lit(0)), F.coalesce(F.size("gone"), F.lit(0))
    joined = documents.select([c for c in documents.columns if c not in ("n_lines", "n_removed")]).join(gone, match, "left")
    return joined.select(*names, F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"),
                         F.when(F.col("text").isNull(), 0).otherwise(counts[0]).alias("n_lines"), F.when(F.col("gone").isNull(), 0).otherwise(counts[1]).alias("n_removed"))


def line_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and the SHA-256 of the text left (null for a null text)."""
    left = without_line_copies(documents.select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
