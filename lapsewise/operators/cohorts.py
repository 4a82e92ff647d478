"""Customer months, monthly KPIs and monthly acquisition cohorts.

All of these run on the customer-month table, one row per customer and
calendar month with a purchase. Per-customer windows over it hold at most one
row per month of history, however much a customer buys, and every cohort
table is keyed by (cohort month, activity month), whose size depends on the
calendar, not on the number of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.functions import rules as R
from lapsewise.functions.numeric import exact_ratio, round_money
from lapsewise.operators.customers import order_pieces
from lapsewise.sources.order_lines import valid_lines
from lapsewise.sources.storage import checkpointed


def customer_months(lines: DataFrame, valid: DataFrame | None = None, pieces: DataFrame | None = None) -> DataFrame:
    """Per customer and calendar month: distinct orders and rounded sales and profit."""
    if pieces is None:
        pieces = order_pieces(valid if valid is not None else valid_lines(lines))
    per_order_month = pieces.groupBy("customer_id", "order_id", R.month_start("order_date").alias("order_month")).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    return per_order_month.groupBy("customer_id", "order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("monthly_orders"),
        round_money(F.sum("sales")).alias("monthly_sales"),
        round_money(F.sum("profit")).alias("monthly_profit"),
    )


def month_history(months: DataFrame) -> DataFrame:
    """Adds each customer's first active month and previous active month."""
    by_customer = Window.partitionBy("customer_id")
    ordered = by_customer.orderBy("order_month")
    return months.withColumn("first_order_month", F.min("order_month").over(by_customer)).withColumn(
        "previous_order_month", F.lag("order_month").over(ordered)
    )


def customer_month_history(lines: DataFrame) -> DataFrame:
    return month_history(customer_months(lines))


def _is_reactivation(rules: ChurnRules) -> F.Column:
    return F.col("previous_order_month").isNotNull() & (
        F.col("order_month") > F.date_add(F.col("previous_order_month"), rules.reactivation_days)
    )


def monthly_kpis_from_history(history: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    month, first = F.col("order_month"), F.col("first_order_month")
    return history.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.count(F.when(month == first, 1)).cast("bigint").alias("new_customers"),
        F.count(F.when(month > first, 1)).cast("bigint").alias("repeat_customers"),
        F.count(F.when(_is_reactivation(rules), 1)).cast("bigint").alias("reactivated_customers"),
        F.sum("monthly_orders").cast("bigint").alias("total_orders"),
        round_money(F.sum("monthly_sales")).alias("total_sales"),
        round_money(F.sum("monthly_profit")).alias("total_profit"),
    )


def monthly_kpis(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Per month: active, new, repeat and reactivated customers, orders, sales and profit."""
    return monthly_kpis_from_history(customer_month_history(lines), rules)


def reactivation_events(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Customer months that count as reactivations, with the previous active month and the gap."""
    history = customer_month_history(lines)
    return history.where(_is_reactivation(rules)).select(
        "customer_id", "order_month", "previous_order_month",
        R.month_offset("order_month", "previous_order_month").alias("gap_months"),
    )


def first_purchase(lines: DataFrame) -> DataFrame:
    """Each customer's cohort: the month of the first valid order."""
    valid = lines.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    return valid.groupBy("customer_id").agg(R.month_start(F.min("order_date")).alias("cohort_month"))


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Distinct (customer, calendar month) pairs with a valid line."""
    valid = lines.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    return valid.select("customer_id", R.month_start("order_date").alias("activity_month")).distinct()


def cohort_sizes(lines: DataFrame) -> DataFrame:
    """Customers acquired per monthly cohort."""
    return first_purchase(lines).groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_customers"))


def cohort_activity_from_history(history: DataFrame) -> DataFrame:
    """Cohort x activity month counts; the customer's first month is its cohort."""
    counts = history.groupBy(
        F.col("first_order_month").alias("cohort_month"), F.col("order_month").alias("activity_month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    return counts.select(
        "cohort_month", "activity_month",
        R.month_offset("activity_month", "cohort_month").alias("cohort_period_month"),
        "active_customers",
    )


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Active customers per cohort and month; lines are reduced to customer months before anything is shuffled."""
    months = monthly_activity(lines).withColumnRenamed("activity_month", "order_month")
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return cohort_activity_from_history(months.withColumn("first_order_month", first))


def retention_from_activity(activity: DataFrame) -> DataFrame:
    """Cohort retention from cohort activity.

    Every customer buys in their own cohort month, so the cohort's size is its
    offset-0 count; a window over the cohort's (calendar-bounded) rows supplies
    it without a join.
    """
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("cohort_period_month") == 0, F.col("active_customers"))).over(per_cohort)
    out = activity.withColumn("cohort_customers", size.cast("bigint"))
    return out.select(
        "cohort_month", "activity_month", "cohort_period_month", "cohort_customers",
        F.col("active_customers").alias("retained_customers"),
        (F.col("cohort_customers") - F.col("active_customers")).cast("bigint").alias("inactive_from_cohort"),
        exact_ratio("active_customers", "cohort_customers", multiplier=100).alias("retention_rate_pct"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Retained and inactive customers and retention rate per cohort and later active month."""
    return retention_from_activity(cohort_activity(lines))


def retention_matrix(retention: DataFrame, periods=None) -> DataFrame:
    """Cohorts as rows, month offsets as ``month_<n>`` columns holding the retention rate.

    ``periods`` fixes the offsets; otherwise the observed offsets are looked up
    first (a list bounded by the months of history), for which the retention table is stored.
    """
    if periods is None:
        retention = checkpointed(retention)
        periods = sorted(r[0] for r in retention.select("cohort_period_month").distinct().collect())
    periods = [int(p) for p in periods]
    wide = retention.groupBy("cohort_month").pivot("cohort_period_month", periods).agg(F.max("retention_rate_pct"))
    return wide.select("cohort_month", *[F.col(str(p)).alias(f"month_{p}") for p in periods]).orderBy("cohort_month")
