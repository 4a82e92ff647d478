"""Per-customer lifetime, recency and period metrics.

The plan is built around one compact intermediate, the *order piece*: one row
per (customer_id, order_id, order_date) carrying its line count, sums,
non-null counts, the customer's name and the newest line's profile. Lines are
shuffled once (on customer_id, order_id), de-duplicated and rolled up to pieces
in that same stage; every later step aggregates pieces with map-side partial
aggregation, so a single very large customer never lands whole in one task.

Distinct counts are avoided as such: orders are counted by grouping pieces to
one row per order, and order days by grouping pieces to one row per
(customer, day). Gaps between consecutive lines use the closed form
(last - first) / (lines - 1), which is what the mean of consecutive line gaps
reduces to, so no sort over a customer's lines is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.functions import rules as R
from lapsewise.functions.numeric import MONEY, exact_ratio, round_money
from lapsewise.sources.order_lines import analysis_date_of, has_keys, keyed_lines, valid_lines

PROFILE_FIELDS = ("segment", "region", "state", "city")


def analysis_date(lines: DataFrame) -> DataFrame:
    """One row: the latest order date among keyed lines (null when there are none)."""
    return lines.where(has_keys()).agg(F.max("order_date").cast("date").alias("analysis_date"))


def order_pieces(valid: DataFrame) -> DataFrame:
    """One row per (customer_id, order_id, order_date) of valid lines.

    Runs in the stage that de-duplicated the lines: the grouping keys contain
    the (customer_id, order_id) partitioning, so no exchange is added.
    """
    newest_fields = [c for c in ("line_id",) + PROFILE_FIELDS if c in valid.columns]
    return valid.groupBy("customer_id", "order_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.count("sales").alias("sales_lines"),
        F.sum("profit").alias("profit"),
        F.min("customer_name").alias("customer_name"),
        F.max(F.struct(*newest_fields)).alias("newest"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Valid lines rolled up to one row per (order_id, customer_id, order_date)."""
    pieces = order_pieces(valid_lines(lines))
    return pieces.select(
        "order_id", "customer_id", F.col("order_date").cast("date").alias("order_date"),
        F.col("lines").cast("bigint").alias("lines"), "sales", "profit",
    )


def _window_flags(age: Column, rules: ChurnRules):
    in_last = age <= rules.last_period_days
    in_prev = (age > rules.last_period_days) & (age <= rules.previous_period_days)
    in_year = age <= rules.twelve_month_days
    return in_last, in_prev, in_year


def customer_features(
    lines: DataFrame,
    as_of: _dt.date | None = None,
    rules: ChurnRules = DEFAULT_RULES,
    valid: DataFrame | None = None,
) -> DataFrame:
    """Raw per-customer aggregates every customer metric is derived from.

    ``as_of`` drops later lines and measures every day count back from that
    date; by default the analysis date is the latest valid order date.
    ``valid`` lets a caller pass lines that are already validated.
    """
    if as_of is not None:
        as_of_col = F.lit(as_of).cast("date")
        lines = lines.where(F.col("order_date") <= as_of_col)
        d = as_of_col
    else:
        d = analysis_date_of(lines)
    if valid is None:
        valid = valid_lines(lines)
    # Distinct (customer, day) pairs need no de-duplication of copies: they are
    # taken from the keyed lines with a map-side distinct, so this branch
    # shuffles at most one row per (customer, day) and task.
    days = keyed_lines(lines, ("customer_id", "order_date")).distinct()
    return features_from_pieces(order_pieces(valid), d, rules, days)


def features_from_pieces(pieces: DataFrame, d: Column, rules: ChurnRules = DEFAULT_RULES,
                         days: DataFrame | None = None) -> DataFrame:
    """Customer aggregates from order pieces, measured back from the analysis date ``d``.

    ``days`` holds distinct (customer_id, order_date) pairs; by default they
    are taken from the pieces themselves.
    """
    pieces = pieces.withColumn("age", F.datediff(d, F.col("order_date")))
    in_last, in_prev, in_year = _window_flags(F.col("age"), rules)

    def flag(cond: Column) -> Column:
        return F.max(F.when(cond, 1).otherwise(0))

    def part(cond: Column, col: str) -> Column:
        return F.sum(F.when(cond, F.col(col)))

    orders = pieces.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.sum("lines").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("profit").alias("profit"),
        flag(in_last).alias("in_last"),
        flag(in_prev).alias("in_prev"),
        flag(in_year).alias("in_year"),
        part(in_last, "sales").alias("sales_last"),
        part(in_prev, "sales").alias("sales_prev"),
        part(in_last, "profit").alias("profit_last"),
        part(in_prev, "profit").alias("profit_prev"),
        part(in_year, "sales").alias("sales_year"),
        F.min("customer_name").alias("customer_name"),
        F.max(F.struct("order_date", "order_id", "newest")).alias("newest"),
    )
    customers = orders.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("sales_sum"),
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("profit").alias("profit_sum"),
        F.sum("in_last").cast("bigint").alias("orders_last_90_days"),
        F.sum("in_prev").cast("bigint").alias("orders_previous_90_days"),
        F.sum("in_year").cast("bigint").alias("orders_last_12_months"),
        F.sum("sales_last").alias("sales_last_sum"),
        F.sum("sales_prev").alias("sales_prev_sum"),
        F.sum("profit_last").alias("profit_last_sum"),
        F.sum("profit_prev").alias("profit_prev_sum"),
        F.sum("sales_year").alias("sales_year_sum"),
        F.max("newest").alias("newest"),
    )
    if days is None:
        days = pieces.select("customer_id", "order_date").distinct()
    day_counts = days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_order_days"))
    # Every customer has at least one day, so the left join keeps the same rows and lets
    # Catalyst drop this branch whenever active_order_days is not used.
    return customers.join(day_counts, "customer_id", "left").withColumn("analysis_date", d.cast("date"))


# ---------------------------------------------------------------------------
# Projections of the feature table.
# ---------------------------------------------------------------------------

LIFETIME_COLUMNS = (
    "customer_id", "customer_name", "first_order_date", "last_order_date", "total_orders", "active_order_days",
    "lifetime_sales", "lifetime_profit", "avg_line_sales", "avg_order_value", "profit_margin_pct",
)


def lifetime_from_features(features: DataFrame) -> DataFrame:
    typed = features.withColumns({
        "first_order_date": F.col("first_order_date").cast("date"),
        "last_order_date": F.col("last_order_date").cast("date"),
        "total_orders": F.col("total_orders").cast("bigint"),
        "active_order_days": F.col("active_order_days").cast("bigint"),
        **lifetime_money_columns(),
    })
    return typed.select(*LIFETIME_COLUMNS)


def customer_lifetime(lines: DataFrame) -> DataFrame:
    """Per-customer first/last dates, order and day counts, sales, profit, averages and margin."""
    return lifetime_from_features(customer_features(lines))


def order_gap_column() -> Column:
    """Mean days between consecutive lines: (last - first) / (lines - 1), exact to 2 places."""
    ratio = exact_ratio("datediff(last_order_date, first_order_date)", "line_count - 1")
    return F.when(F.col("line_count") >= 2, ratio)


def order_gaps(lines: DataFrame) -> DataFrame:
    """Mean gap between a customer's consecutive valid lines, for customers with two or more lines."""
    f = customer_features(lines)
    return f.where(F.col("line_count") >= 2).select(
        "customer_id", order_gap_column().alias("avg_days_between_orders")
    )


def lifetime_money_columns() -> dict[str, Column]:
    """Rounded lifetime money and averages from the raw sums."""
    return {
        "lifetime_sales": round_money(F.col("sales_sum")),
        "lifetime_profit": round_money(F.col("profit_sum")),
        "avg_line_sales": exact_ratio("sales_sum", "sales_lines"),
        "avg_order_value": exact_ratio("sales_sum", "total_orders"),
        "profit_margin_pct": exact_ratio("profit_sum", "sales_sum", multiplier=100),
    }


def base_columns(rules: ChurnRules = DEFAULT_RULES) -> dict[str, Column]:
    """Recency, span, mean gap and frequency label from the raw aggregates."""
    gap = F.coalesce(order_gap_column(), F.lit(rules.default_gap_days).cast(MONEY))
    return {
        "customer_lifespan_days": F.datediff("last_order_date", "first_order_date"),
        "days_since_last_order": F.datediff(F.col("analysis_date"), F.col("last_order_date")),
        "avg_days_between_orders": gap.cast(MONEY),
        "customer_segment": R.frequency_segment("total_orders"),
    }


def period_sum_columns() -> dict[str, Column]:
    """Period sums rounded to 2 places, 0 for an empty period."""
    def zero_rounded(col: str) -> Column:
        return round_money(F.coalesce(F.col(col), F.lit(0)))

    return {
        "sales_last_90_days": zero_rounded("sales_last_sum"),
        "sales_previous_90_days": zero_rounded("sales_prev_sum"),
        "profit_last_90_days": zero_rounded("profit_last_sum"),
        "profit_previous_90_days": zero_rounded("profit_prev_sum"),
        "sales_last_12_months": zero_rounded("sales_year_sum"),
    }


def period_change_columns() -> dict[str, Column]:
    """Percent changes between the two periods and the behaviour trend, from the rounded sums."""
    def change(last: str, prev: str) -> Column:
        return exact_ratio(f"{last} - {prev}", prev, multiplier=100)

    return {
        "order_change_pct": change("orders_last_90_days", "orders_previous_90_days"),
        "sales_change_pct": change("sales_last_90_days", "sales_previous_90_days"),
        "profit_change_pct": change("profit_last_90_days", "profit_previous_90_days"),
        "behavior_trend": R.behavior_trend(),
    }


def with_base_metrics(features: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Adds recency, gap, deadline, inactivity ratio and frequency label to the feature table."""
    step1 = features.withColumns(base_columns(rules))
    step2 = step1.withColumn(
        "expected_reorder_days", R.expected_reorder_days("total_orders", "avg_days_between_orders", rules)
    )
    return step2.withColumn(
        "inactivity_ratio", exact_ratio("days_since_last_order", "expected_reorder_days")
    )


CUSTOMER_BASE_COLUMNS = (
    "customer_id", "customer_name", "analysis_date", "first_order_date", "last_order_date",
    "customer_lifespan_days", "days_since_last_order", "total_orders", "active_order_days",
    "lifetime_sales", "lifetime_profit", "avg_line_sales", "avg_order_value", "profit_margin_pct",
    "avg_days_between_orders", "expected_reorder_days", "inactivity_ratio", "customer_segment",
)


def with_period_metrics(features: DataFrame) -> DataFrame:
    """Adds rounded period sums, percent changes and the behaviour trend."""
    return features.withColumns(period_sum_columns()).withColumns(period_change_columns())


PERIOD_COLUMNS = (
    "customer_id", "customer_name", "orders_last_90_days", "orders_previous_90_days",
    "sales_last_90_days", "sales_previous_90_days", "profit_last_90_days", "profit_previous_90_days",
    "orders_last_12_months", "sales_last_12_months",
)
TREND_COLUMNS = PERIOD_COLUMNS + ("order_change_pct", "sales_change_pct", "profit_change_pct", "behavior_trend")


def with_lifetime(features: DataFrame) -> DataFrame:
    """Feature table plus the rounded lifetime money columns (raw sums stay for later rules)."""
    return features.withColumns(lifetime_money_columns())


def base_from_features(features: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    return with_base_metrics(with_lifetime(features), rules).select(*CUSTOMER_BASE_COLUMNS)


def customer_base(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Lifetime metrics with recency, reorder deadline, inactivity ratio and frequency label."""
    return base_from_features(customer_features(lines, rules=rules), rules)


def period_activity(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Orders, sales and profit in the last and previous 90 days and the last twelve months."""
    return with_period_metrics(customer_features(lines, rules=rules)).select(*PERIOD_COLUMNS)


def behavior_trend(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Period activity with percent changes and the six-way trend label."""
    return with_period_metrics(customer_features(lines, rules=rules)).select(*TREND_COLUMNS)


def latest_profile(lines: DataFrame) -> DataFrame:
    """Segment, region, state and city of each customer's newest valid line.

    Newest means greatest (order_date, order_id, line_id); the maximum of a struct is taken before the
    shuffle already, so one row for each customer and task leaves it, and copies need no removal.
    """
    order = ("order_date", "order_id", "line_id")
    keyed = keyed_lines(lines, ("customer_id", *order, *PROFILE_FIELDS))
    newest = keyed.groupBy("customer_id").agg(F.max(F.struct(*order, *PROFILE_FIELDS)).alias("newest"))
    return newest.select("customer_id", *(F.col("newest")[c].alias(c) for c in PROFILE_FIELDS))


def order_sequence(lines: DataFrame) -> DataFrame:
    """Every valid line with the order date of the same customer's previous line.

    Lines are ordered by (order_date, order_id, line_id) within a customer. A
    line that is not the first of its customer's day takes its own date; the
    first line of a day takes the customer's previous active day. Only the
    per-customer series of distinct days needs a window, and its length is
    bounded by the calendar, not by how many lines a customer has.
    """
    valid = valid_lines(lines)
    days = valid.groupBy("customer_id", "order_date").agg(
        F.min(F.struct("order_id", "line_id")).alias("first_key")
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.withColumn("previous_day", F.lag("order_date").over(w))
    joined = valid.select("line_id", "customer_id", "order_id", "order_date").join(
        days, ["customer_id", "order_date"]
    )
    is_first = (F.col("first_key.order_id") == F.col("order_id")) & (F.col("first_key.line_id") == F.col("line_id"))
    return joined.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        "customer_id",
        "order_id",
        F.col("order_date").cast("date").alias("order_date"),
        F.when(is_first, F.col("previous_day")).otherwise(F.col("order_date")).cast("date").alias("previous_order_date"),
    )
