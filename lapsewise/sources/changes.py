"""Applying the order-line change feed (inserts, updates, deletes) to the loaded lines.

For each line the latest change by (changed_at, change_id) decides: a delete
removes the line, an insert or update replaces every column. The latest
change and the latest loaded copy are picked with a row_number window per
line_id; a line has only a few copies and changes, so the shuffle on line_id
is balanced and unused columns are pruned before it.

A stored current-lines table is a snapshot, one row per line with the change behind it, and
the batches written since. A batch costs what it holds; the snapshot is rewritten, as a new release beside the old one, only once
several batches have come together. A batch that failed half-way is never read, and one written twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.sources.order_lines import ORDER_LINE_COLUMNS, read_table
from lapsewise.sources.storage import latest_release, numbered, release, stored_parts

# Columns a change event carries besides its id, time and operation.
CHANGE_PAYLOAD = tuple(c for c in ORDER_LINE_COLUMNS if c not in ("line_id", "loaded_at"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The deciding change per line_id: greatest (changed_at, change_id); copies collapse.

    A line has only a few changes, so the window's groups are small, and
    columns the caller does not use are pruned before the shuffle.
    """
    order = Window.partitionBy("line_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    ranked = changes.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).select("line_id", "changed_at", "change_id", "op", *CHANGE_PAYLOAD)


def current_loaded_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id of the loaded lines; among differing rows the latest loaded_at counts."""
    order = Window.partitionBy("line_id").orderBy(F.col("loaded_at").desc())
    ranked = lines.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).select(*ORDER_LINE_COLUMNS)


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every order line after the change feed: one row per remaining line_id."""
    current = current_loaded_lines(lines)
    latest = latest_changes(changes)
    merged = current.alias("l").join(latest.alias("c"), "line_id", "full_outer")
    changed = F.col("c.op").isNotNull()
    cols = []
    for c in ORDER_LINE_COLUMNS:
        if c == "line_id":
            cols.append(F.col("line_id"))
        elif c == "loaded_at":
            cols.append(F.when(changed, F.col("c.changed_at")).otherwise(F.col("l.loaded_at")).alias(c))
        else:
            cols.append(F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"l.{c}")).alias(c))
    return merged.where(~changed | (F.col("c.op") != "D")).select(*cols)


STATE_COLUMNS = (*ORDER_LINE_COLUMNS, "deleted", "last_changed_at", "last_change_id")
MOST_BATCHES = 8
FILTER_WORDS = 2**20


def split_by_ids(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose line_id may be among those of ``wanted``, rows whose line_id surely is not), without a shuffle of ``rows``.

    A broadcast table of at most FILTER_WORDS words of 64 bits marks the hashes of the wanted ids.
    """
    hashed = F.xxhash64(F.col("line_id").cast("bigint"))
    word, bit = hashed.bitwiseAND(FILTER_WORDS - 1), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 58).cast("int"))
    words = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    among = F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(bit) != 0
    return marked.where(among).select(*rows.columns), marked.where(~among).select(*rows.columns)


def loaded_states(lines: DataFrame) -> DataFrame:
    """Loaded lines in the shape of a snapshot: no change lies behind them.

    Only ids are shuffled to find repeated ones; whole lines are compared among those alone.
    """
    repeated = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    contested, single = split_by_ids(lines, repeated)
    return single.select(*ORDER_LINE_COLUMNS).unionByName(current_loaded_lines(contested)).select(
        *ORDER_LINE_COLUMNS, F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp").alias("last_changed_at"), F.lit(None).cast("bigint").alias("last_change_id"))


def changed_states(changes: DataFrame) -> DataFrame:
    """The deciding change of each line in the shape of a snapshot; a deleted line keeps nothing but its id."""
    latest = latest_changes(changes).withColumn("loaded_at", F.col("changed_at"))
    deleted = F.col("op") == "D"
    return latest.select(
        "line_id", *[F.when(~deleted, F.col(c)).alias(c) for c in ORDER_LINE_COLUMNS if c != "line_id"],
        deleted.alias("deleted"), F.col("changed_at").alias("last_changed_at"), F.col("change_id").cast("bigint").alias("last_change_id"))


def newest_states(states: DataFrame) -> DataFrame:
    """One row per line_id: the latest change decides, and only without any the latest load."""
    newest = Window.partitionBy("line_id").orderBy(*map(F.desc_nulls_last, ("last_changed_at", "last_change_id", "loaded_at")))
    return states.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").select(*STATE_COLUMNS)


def merged_snapshot(snapshot: DataFrame, recent: DataFrame) -> DataFrame:
    """``snapshot`` with ``recent`` states merged in; lines without recent ones are neither shuffled nor ranked, but for a few."""
    contested, rest = split_by_ids(snapshot, recent)
    return rest.select(*STATE_COLUMNS).unionByName(newest_states(contested.unionByName(recent)))


def live_lines(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(~F.col("deleted")).select(*ORDER_LINE_COLUMNS)


def _append(rows: DataFrame, path: str, known: Column) -> None:
    """Adds a batch of the states in ``rows`` that the table has not passed already, which ``known`` tells."""
    spark = rows.sparkSession
    snapshot, batches, number = stored_parts(spark, path)
    for part in filter(None, ([snapshot] if snapshot else [], batches)):
        states = spark.read.schema(rows.schema).parquet(*part).select("line_id", "loaded_at", "last_changed_at", "last_change_id")
        rows = rows.alias("new").join(states.alias("old"), (F.col("new.line_id") == F.col("old.line_id")) & known, "left_anti")
    rows.write.parquet(f"{path}/batches/{number}")


def write_current_lines(lines: DataFrame, path: str) -> None:
    """Brings the loaded lines into a current-lines table: all at first, later those that it does not hold yet."""
    _append(loaded_states(lines), path, F.expr("old.last_changed_at is not null or old.loaded_at >= new.loaded_at"))


def merge_changes(spark: SparkSession, path: str, changes: DataFrame, most_batches: int = MOST_BATCHES) -> None:
    """Merges a batch of change events, which may come late, twice and in any order.

    Once more than ``most_batches`` batches have come together, they are folded into a new snapshot.
    """
    later = "(old.last_changed_at, old.last_change_id) >= (new.last_changed_at, new.last_change_id)"
    _append(changed_states(changes), path, F.expr(f"old.last_changed_at is not null and {later}"))
    if len(stored_parts(spark, path)[1]) > most_batches:
        compact(spark, path)


def compact(spark: SparkSession, path: str) -> None:
    """Folds all batches into a new snapshot, which replaces the old one as a whole once it is complete."""
    _, batches, number = stored_parts(spark, path)
    if batches:
        release(spark, f"{path}/snapshots", number - 1, {"rows": _current_states(spark, path)})


def _current_states(spark: SparkSession, path: str) -> DataFrame:
    snapshot, batches, _ = stored_parts(spark, path)
    # A batch has one row per line, as a snapshot has, so the first one serves until there is a snapshot.
    first, *recent = filter(None, [snapshot, *batches])
    states = spark.read.parquet(first)
    return merged_snapshot(states, spark.read.parquet(*recent)) if recent else states


def read_current_lines(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a stored current-lines table, in the order-line shape."""
    return live_lines(_current_states(spark, path))


def states_between(lines: DataFrame, changes: DataFrame, since: _dt.datetime | None, before: _dt.datetime, late_days: int = 0) -> DataFrame:
    """States from lines loaded and changes made from ``since`` (null: ever) to, not including, ``before``.

    Changes are taken from ``late_days`` earlier on, as events may arrive that long after they happened.
    """
    lines, changes = lines.where(F.col("loaded_at") < F.lit(before)), changes.where(F.col("changed_at") < F.lit(before))
    if since is not None:
        lines = lines.where(F.col("loaded_at") >= F.lit(since))
        changes = changes.where(F.col("changed_at") >= F.lit(since - _dt.timedelta(days=late_days)))
    return newest_states(loaded_states(lines).unionByName(changed_states(changes)))


def write_snapshot(lines: DataFrame, changes: DataFrame, before: _dt.datetime, path: str, late_days: int = 90) -> DataFrame:
    """Stores the state of every line at ``before``, deleted ones included, and returns it.

    An earlier snapshot in ``path`` is built upon: only rows since then are read, and changes of the
    ``late_days`` before it again, in case some arrived late. The new snapshot is a release of its own, so readers see it whole or not at all.
    """
    spark, wanted = lines.sparkSession, int(before.timestamp())
    stored = [(at, latest_release(spark, f"{path}/{at}")) for at in numbered(spark, path) if at <= wanted]
    at, number = max(((at, n) for at, n in stored if n is not None), default=(None, None))
    since = None if at is None else _dt.datetime.fromtimestamp(at, _dt.timezone.utc)
    states = states_between(lines, changes, since, before, late_days)
    if at is not None:
        states = merged_snapshot(spark.read.parquet(f"{path}/{at}/{number}/lines"), states)
    new = max(numbered(spark, f"{path}/{wanted}"), default=0) + 1
    release(spark, f"{path}/{wanted}", new, {"lines": states})
    return spark.read.parquet(f"{path}/{wanted}/{new}/lines")


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_line_changes")
