"""Every version of each order line with the time it held, and the reports that this makes possible.

A version begins when its line was loaded or changed and ends with the line's next change.
Lines and changes meet in a single shuffle by line; a line has only a few of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions import rules as R
from lapsewise.sources.changes import CHANGE_PAYLOAD
from lapsewise.sources.order_lines import has_keys


def order_line_history(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """line_id, valid_from, valid_to (null: still valid) and the columns of every version of every line.

    Of changes of one instant the greatest change_id counts. A deletion ends a version and starts
    none. The loaded row is a version only if no change of the line is as old.
    """
    payload = [F.col(c) for c in CHANGE_PAYLOAD]
    loaded = lines.select("line_id", F.col("loaded_at").alias("valid_from"), F.lit(None).cast("bigint").alias("change"), F.lit("L").alias("op"), *payload)
    events = loaded.unionByName(changes.select("line_id", F.col("changed_at").alias("valid_from"), F.col("change_id").cast("bigint").alias("change"), "op", *payload))
    # At one instant changes come before the loaded row, which they outrank.
    order = Window.partitionBy("line_id").orderBy("valid_from", F.asc_nulls_last("change"))
    after = order.rowsBetween(1, Window.unboundedFollowing)
    changed_at = F.when(F.col("change").isNotNull(), F.col("valid_from"))
    versions = events.withColumns({
        "valid_to": F.min(changed_at).over(after),
        "_changed": F.count("change").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("op").over(order),
    })
    is_loaded = F.col("op") == "L"
    holds = F.when(is_loaded, (F.col("_changed") == 0) & ~F.col("_next").eqNullSafe(F.lit("L")))
    holds = holds.otherwise((F.col("op") != "D") & ~F.col("valid_to").eqNullSafe(F.col("valid_from")))
    return versions.where(holds).select("line_id", "valid_from", "valid_to", *CHANGE_PAYLOAD)


def lines_at(history: DataFrame, instant: _dt.datetime) -> DataFrame:
    """The order lines as they stood at ``instant``, with ``loaded_at`` telling since when."""
    at = F.lit(instant)
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.select("line_id", *CHANGE_PAYLOAD, F.col("valid_from").alias("loaded_at"))


def restated_sales_bridge(history: DataFrame, first: _dt.datetime, second: _dt.datetime) -> DataFrame:
    """Per month over by ``first``: its sales in the reports of both instants, and what was added, removed and corrected between them.

    A line that moved to another month is removed from one and added to the other. One pass:
    each version counts for the instants at which it held.
    """
    held = lambda at: (F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at)))
    versions = history.where(has_keys()).select(
        "line_id", R.month_start("order_date").alias("order_month"), F.coalesce("sales", F.lit(0)).alias("sales"),
        held(first).alias("in_first"), held(second).alias("in_second")).where("in_first or in_second")
    over = F.add_months("order_month", 1) <= F.lit(first.astimezone(_dt.timezone.utc).date())
    per_line = versions.where(over).groupBy("order_month", "line_id").agg(
        F.sum(F.when(F.col("in_first"), F.col("sales"))).alias("first"), F.sum(F.when(F.col("in_second"), F.col("sales"))).alias("second"))
    amount = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("decimal(28,4)")
    a, b = F.col("first"), F.col("second")
    return per_line.groupBy("order_month").agg(
        amount(a.isNotNull(), a).alias("first_sales"),
        amount(a.isNull(), b).alias("added_sales"),
        amount(b.isNull(), a).alias("removed_sales"),
        amount(a.isNotNull() & b.isNotNull(), b - a).alias("corrected_sales"),
        amount(b.isNotNull(), b).alias("second_sales"))
