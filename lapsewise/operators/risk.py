"""The central customer risk table and its dashboard views.

Lifetime, base and period metrics come from a single customer aggregate
(``customer_features``), so the three per-customer relations never have to be
joined back together; the score, band, status, flags and action are column
expressions on top of it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.functions import rules as R
from lapsewise.functions.numeric import exact_ratio
from lapsewise.operators.customers import (
    PROFILE_FIELDS,
    base_columns,
    customer_features,
    lifetime_money_columns,
    period_change_columns,
    period_sum_columns,
)

RISK_COLUMNS = (
    "customer_id", "customer_name", "analysis_date", "first_order_date", "last_order_date",
    "customer_lifespan_days", "days_since_last_order", "expected_reorder_days", "inactivity_ratio",
    "total_orders", "active_order_days", "lifetime_sales", "lifetime_profit", "avg_order_value",
    "profit_margin_pct", "customer_segment", "orders_last_90_days", "orders_previous_90_days",
    "sales_last_90_days", "sales_previous_90_days", "profit_last_90_days", "sales_change_pct",
    "profit_change_pct", "behavior_trend", "churn_risk_score", "churn_risk_band", "inactivity_status",
    "churn_flag", "declining_behavior_flag", "recommended_retention_action",
)

DETAIL_COLUMNS = (
    "customer_id", "customer_name", "segment", "region", "state", "city", "analysis_date",
    "first_order_date", "last_order_date", "days_since_last_order", "expected_reorder_days",
    "inactivity_ratio", "total_orders", "lifetime_sales", "lifetime_profit", "avg_order_value",
    "profit_margin_pct", "customer_segment", "orders_last_90_days", "sales_last_90_days",
    "sales_previous_90_days", "sales_change_pct", "behavior_trend", "churn_risk_score",
    "churn_risk_band", "inactivity_status", "churn_flag", "declining_behavior_flag",
    "recommended_retention_action",
)


def scored(features: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Feature table with every base, period and risk column added (raw sums kept).

    Columns are added in five projections, one per level of dependency, so
    the plan is analysed a handful of times rather than once per column.
    """
    level1 = features.withColumns({
        **lifetime_money_columns(),
        **base_columns(rules),
        **period_sum_columns(),
    })
    level2 = level1.withColumns({
        "expected_reorder_days": R.expected_reorder_days("total_orders", "avg_days_between_orders", rules),
        **period_change_columns(),
    })
    level3 = level2.withColumns({
        "inactivity_ratio": exact_ratio("days_since_last_order", "expected_reorder_days"),
        **{name: component() for name, component in R.SCORE_COMPONENTS},
    })
    score = None
    for name, _ in R.SCORE_COMPONENTS:
        score = F.col(name) if score is None else score + F.col(name)
    level4 = level3.withColumn("churn_risk_score", score.cast("int"))
    return level4.withColumns({
        "churn_risk_band": R.risk_band(rules=rules),
        "inactivity_status": R.inactivity_status(rules=rules),
        "churn_flag": R.churn_flag(rules=rules),
        "declining_behavior_flag": R.declining_flag(),
        "recommended_retention_action": R.retention_action(rules=rules),
        "analysis_date": F.col("analysis_date").cast("date"),
        "first_order_date": F.col("first_order_date").cast("date"),
        "last_order_date": F.col("last_order_date").cast("date"),
    })


def risk_from_features(features: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    return scored(features, rules).select(*RISK_COLUMNS)


def risk_indicators(lines: DataFrame, as_of: _dt.date | None = None, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """One row per customer: lifetime and period metrics, score, band, status, flags and action."""
    return risk_from_features(customer_features(lines, as_of=as_of, rules=rules), rules)


def churn_score_breakdown(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """The six rule components of each customer's score, and their sum."""
    names = [name for name, _ in R.SCORE_COMPONENTS]
    return scored(customer_features(lines, rules=rules), rules).select("customer_id", *names, "churn_risk_score")


def detail_from_features(features: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    newest = F.col("newest.newest")
    out = scored(features, rules).withColumns({c: newest.getField(c) for c in PROFILE_FIELDS})
    return out.select(*DETAIL_COLUMNS)


def customer_detail(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Risk indicators with each customer's newest segment and delivery address.

    The newest profile is carried through the same customer aggregate, so no
    join (and no window over a customer's lines) is needed.
    """
    return detail_from_features(customer_features(lines, rules=rules), rules)
