"""Headline KPIs, summaries and dashboard tables over the customer risk table.

Every report here is a grouped aggregate over one-row-per-customer input, so
Spark runs a partial aggregate per task and merges a handful of rows; the
top-n reports use ``orderBy().limit()``, which plans as a per-task top-n
(TakeOrderedAndProject) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.functions.numeric import MONEY, exact_ratio, rint2

KPI_COLUMNS = (
    "total_customers", "active_customers", "customers_to_watch", "inactive_or_churned_customers",
    "high_risk_customers", "churned_customers", "churn_rate_pct", "total_lifetime_sales",
    "revenue_at_high_risk", "revenue_at_high_risk_pct", "avg_days_since_last_order", "avg_churn_risk_score",
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _sum_money(col) -> Column:
    return F.sum(col).cast(MONEY)


def kpi_summary(risk: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """One row of headline KPIs: counts by status and risk, churn rate, revenue at high risk, means."""
    status = F.col("inactivity_status")
    high = F.col("churn_risk_band").isin(*rules.high_risk_bands)
    labels = rules.status_labels
    agg = risk.agg(
        F.count(F.lit(1)).alias("total_customers"),
        _count_if(status == labels[0]).alias("active_customers"),
        _count_if(status.isin(labels[1], labels[2])).alias("customers_to_watch"),
        _count_if(status.isin(labels[3], labels[4])).alias("inactive_or_churned_customers"),
        _count_if(high).alias("high_risk_customers"),
        _count_if(F.col("churn_flag") == 1).alias("churned_customers"),
        F.sum("lifetime_sales").alias("sales_total"),
        F.sum(F.when(high, F.col("lifetime_sales")).otherwise(F.lit(0))).alias("sales_high"),
        F.sum("days_since_last_order").alias("days_total"),
        F.count("days_since_last_order").alias("days_n"),
        F.sum("churn_risk_score").alias("score_total"),
        F.count("churn_risk_score").alias("score_n"),
    )
    return agg.select(
        F.col("total_customers").cast("bigint").alias("total_customers"),
        "active_customers", "customers_to_watch", "inactive_or_churned_customers",
        "high_risk_customers", "churned_customers",
        exact_ratio("churned_customers", "total_customers", multiplier=100).alias("churn_rate_pct"),
        F.col("sales_total").cast(MONEY).alias("total_lifetime_sales"),
        F.col("sales_high").cast(MONEY).alias("revenue_at_high_risk"),
        exact_ratio("sales_high", "sales_total", multiplier=100).alias("revenue_at_high_risk_pct"),
        exact_ratio("days_total", "days_n").alias("avg_days_since_last_order"),
        exact_ratio("score_total", "score_n").alias("avg_churn_risk_score"),
    )


SEGMENT_KEYS = ("customer_segment", "churn_risk_band", "inactivity_status", "recommended_retention_action")


def segment_summary(risk: DataFrame) -> DataFrame:
    """Customers, revenue and mean risk figures per frequency label, band, status and action."""
    return risk.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _sum_money("lifetime_sales").alias("lifetime_sales"),
        _sum_money("lifetime_profit").alias("lifetime_profit"),
        exact_ratio("sum(days_since_last_order)", "count(days_since_last_order)").alias("avg_days_since_last_order"),
        exact_ratio("sum(churn_risk_score)", "count(churn_risk_score)").alias("avg_churn_risk_score"),
        exact_ratio("sum(inactivity_ratio)", "count(inactivity_ratio)").alias("avg_inactivity_ratio"),
    )


def segments_by_risk(segments: DataFrame) -> DataFrame:
    """Segment summary ordered by mean risk score, highest first (nulls first), then the labels."""
    return segments.orderBy(F.col("avg_churn_risk_score").desc_nulls_first(), *[F.col(k).asc() for k in SEGMENT_KEYS])


def action_summary(priority: DataFrame) -> DataFrame:
    """Customers, revenue, profit, mean score and mean recency per recommended action, by mean score.

    Money and means are doubles rounded with NumPy's rule, as a dashboard export would show them.
    """
    agg = priority.groupBy("recommended_retention_action").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customer_count"),
        F.sum("lifetime_sales").cast("double").alias("lifetime_sales"),
        F.sum("lifetime_profit").cast("double").alias("lifetime_profit"),
        F.avg(F.col("churn_risk_score").cast("double")).alias("avg_churn_risk_score"),
        F.avg(F.col("days_since_last_order").cast("double")).alias("avg_days_since_last_order"),
    )
    out = agg.select(
        "recommended_retention_action", "customer_count",
        rint2("lifetime_sales").alias("lifetime_sales"),
        rint2("lifetime_profit").alias("lifetime_profit"),
        rint2("avg_churn_risk_score").alias("avg_churn_risk_score"),
        rint2("avg_days_since_last_order").alias("avg_days_since_last_order"),
    )
    return out.orderBy(F.col("avg_churn_risk_score").desc(), F.col("recommended_retention_action").asc())


def top_at_risk(risk: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest score, then the highest lifetime sales (nulls first)."""
    return risk.orderBy(
        F.col("churn_risk_score").desc(), F.col("lifetime_sales").desc_nulls_first(), F.col("customer_id").asc()
    ).limit(n)


TOP_PRIORITY_COLUMNS = (
    "retention_priority_rank", "customer_id", "customer_name", "churn_risk_band", "inactivity_status",
    "days_since_last_order", "lifetime_sales", "recommended_retention_action",
)


def top_priorities(priority: DataFrame, n: int = 10) -> DataFrame:
    """The first n customers of the outreach list with the fields shown to retention teams."""
    return (
        priority.orderBy(
            F.col("retention_priority_rank").asc(), F.col("lifetime_sales").desc_nulls_last(), F.col("customer_id").asc()
        )
        .limit(n)
        .select(*TOP_PRIORITY_COLUMNS)
    )


def priority_group_summary(priority: DataFrame) -> DataFrame:
    """Customers, distinct ranks, revenue and mean priority score per outreach tier."""
    return priority.groupBy("priority_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.count_distinct("retention_priority_rank").cast("bigint").alias("distinct_ranks"),
        _sum_money("lifetime_sales").alias("lifetime_sales"),
        F.avg("retention_priority_score").cast("double").alias("avg_priority_score"),
    )


def risk_band_exposure(detail: DataFrame) -> DataFrame:
    """Per band: customers, revenue, their shares of the whole, mean recency and the band's action."""
    per_band = detail.groupBy("churn_risk_band").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_sales").alias("sales"),
        F.sum("days_since_last_order").alias("days_total"),
        F.count("days_since_last_order").alias("days_n"),
        F.min("recommended_retention_action").alias("recommended_retention_action"),
    )
    # At most one row per band, so a window over the whole (tiny) result gives the totals.
    everything = Window.partitionBy()
    joined = per_band.withColumn("all_customers", F.sum("customer_count").over(everything)).withColumn(
        "all_sales", F.sum("sales").over(everything)
    )
    return joined.select(
        "churn_risk_band",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        F.col("sales").cast(MONEY).alias("lifetime_sales"),
        exact_ratio("customer_count", "all_customers", multiplier=100).alias("customer_share_pct"),
        exact_ratio("sales", "all_sales", multiplier=100).alias("revenue_share_pct"),
        exact_ratio("days_total", "days_n").alias("avg_days_since_last_order"),
        "recommended_retention_action",
    )


def inactivity_breakdown(detail: DataFrame) -> DataFrame:
    """Per inactivity status: customers, lifetime revenue and mean days since the last order."""
    return detail.groupBy("inactivity_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _sum_money("lifetime_sales").alias("lifetime_sales"),
        exact_ratio("sum(days_since_last_order)", "count(days_since_last_order)").alias("avg_days_since_last_order"),
    )


def critical_customers(detail: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Customers of the critical band with revenue, recency, score, location and action."""
    # The band is a function of the score alone; testing the score keeps the filter small.
    return detail.where(F.col("churn_risk_score") >= rules.band_cuts[0]).select(
        "customer_id", "customer_name", "segment", "region", "lifetime_sales", "days_since_last_order",
        "churn_risk_score", "inactivity_status", "recommended_retention_action",
    )


def top_revenue_at_risk(detail: DataFrame, n: int = 10, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """The n highest-revenue customers in the high and critical bands."""
    return (
        detail.where(F.col("churn_risk_score") >= rules.band_cuts[1])
        .orderBy(F.col("lifetime_sales").desc_nulls_last(), F.col("customer_id").asc())
        .limit(n)
        .select(
            "customer_id", "customer_name", "lifetime_sales", "churn_risk_band", "churn_risk_score",
            "days_since_last_order", "recommended_retention_action",
        )
    )


def churned_customers(risk: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Flagged customers with the reason: high score, long absence, or both."""
    by_score = F.col("churn_risk_score") >= rules.churn_score
    by_absence = F.col("days_since_last_order") > rules.churn_absence_days
    reason = (
        F.when(by_score & by_absence, F.lit("both"))
        .when(by_score, F.lit("score"))
        .otherwise(F.lit("absence"))
    )
    return risk.where(F.col("churn_flag") == 1).select(
        "customer_id", "churn_risk_score", "days_since_last_order", "churn_risk_band", "lifetime_sales",
        reason.alias("flag_reason"),
    )


def declining_customers(risk: DataFrame) -> DataFrame:
    """Customers whose recent buying declines or has stopped, with period sales and change."""
    return risk.where(F.col("declining_behavior_flag") == 1).select(
        "customer_id", "behavior_trend", "sales_last_90_days", "sales_previous_90_days", "sales_change_pct",
        "lifetime_sales", "churn_risk_band",
    )


def risk_by_region(detail: DataFrame) -> DataFrame:
    """Customers, revenue, churned count and mean score per newest region and band."""
    return detail.groupBy("region", "churn_risk_band").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _sum_money("lifetime_sales").alias("lifetime_sales"),
        _count_if(F.col("churn_flag") == 1).alias("churned_customers"),
        exact_ratio("sum(churn_risk_score)", "count(churn_risk_score)").alias("avg_churn_risk_score"),
    )


def frequency_mix(base: DataFrame) -> DataFrame:
    """Customers, revenue and mean order count per purchase-frequency label."""
    return base.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _sum_money("lifetime_sales").alias("lifetime_sales"),
        exact_ratio("sum(total_orders)", "count(total_orders)").alias("avg_total_orders"),
    )


def retention_trend(monthly: DataFrame) -> DataFrame:
    """Monthly shares of new, repeat and reactivated customers among active customers."""
    active = F.col("active_customers")
    return monthly.select(
        "order_month", "active_customers",
        exact_ratio("new_customers", "active_customers", multiplier=100).alias("new_share_pct"),
        exact_ratio("repeat_customers", "active_customers", multiplier=100).alias("repeat_share_pct"),
        exact_ratio("reactivated_customers", "active_customers", multiplier=100).alias("reactivated_share_pct"),
    )
