"""Rule-based churn labels and score components as Column expressions.

Each function maps already-computed customer columns to one label or one
number, so the same rules run inside whole-stage codegen for the current
snapshot, an as-of date, every month end of a backfill and streaming alerts.
Within a rule the first matching case wins.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise import config as C
from lapsewise.config import ChurnRules, DEFAULT_RULES


def _col(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def frequency_segment(total_orders="total_orders") -> Column:
    """Purchase-frequency label from lifetime distinct orders."""
    n = _col(total_orders)
    return (
        F.when(n == 1, F.lit(C.ONE_TIME))
        .when(n.between(2, 5), F.lit(C.REPEAT))
        .when(n > 5, F.lit(C.LOYAL))
        .otherwise(F.lit("Unknown"))
    )


def expected_reorder_days(total_orders, avg_gap, rules: ChurnRules = DEFAULT_RULES) -> Column:
    """Reorder deadline: fixed for one-order customers, else 1.5 x mean gap rounded to a whole day, with a floor."""
    scaled = F.round(_col(avg_gap) * F.lit(Decimal(rules.deadline_multiplier)), 0)
    deadline = F.greatest(scaled, F.lit(Decimal(rules.deadline_floor)))
    return (
        F.when(_col(total_orders) == 1, F.lit(rules.single_order_deadline))
        .otherwise(deadline.cast("int"))
        .cast("int")
    )


def behavior_trend(
    orders_last="orders_last_90_days",
    orders_previous="orders_previous_90_days",
    sales_last="sales_last_90_days",
    sales_previous="sales_previous_90_days",
    rules: ChurnRules = DEFAULT_RULES,
) -> Column:
    """Six-way direction of recent buying.

    The sales ratio r = (last - previous) / previous is compared exactly by
    cross-multiplying with the positive base instead of dividing.
    """
    ol, op = _col(orders_last), _col(orders_previous)
    sl, sp = _col(sales_last), _col(sales_previous)
    change = sl - sp

    def ratio_at_most(cut: str) -> Column:
        return change <= sp * F.lit(Decimal(cut))

    def ratio_at_least(cut: str) -> Column:
        return change >= sp * F.lit(Decimal(cut))

    positive_base = sp > 0
    return (
        F.when((ol == 0) & (op > 0), F.lit(C.RECENTLY_INACTIVE))
        .when(positive_base & ratio_at_most(rules.sharp_decline_ratio), F.lit(C.SHARP_DECLINE))
        .when(positive_base & ratio_at_most(rules.decline_ratio), F.lit(C.DECLINING))
        .when(positive_base & ratio_at_least(rules.growth_ratio), F.lit(C.GROWING))
        .when((sl > 0) & (sp == 0), F.lit(C.NEW_OR_REACTIVATED))
        .otherwise(F.lit(C.STABLE))
    )


def recency_points(days="days_since_last_order") -> Column:
    d = _col(days)
    return (
        F.when(d > 180, 40)
        .when(d.between(91, 180), 30)
        .when(d.between(61, 90), 20)
        .when(d.between(31, 60), 10)
        .otherwise(0)
        .cast("int")
    )


def inactivity_points(days="days_since_last_order", deadline="expected_reorder_days") -> Column:
    """Points for the inactivity ratio rounded to 2 places (>= 2.00: 25, >= 1.50: 15, >= 1.00: 10).

    For days >= 0 and a positive deadline, round(days / deadline, 2) >= c holds
    exactly when days / deadline >= c - 0.005, that is when
    200 * days >= (200 * c - 1) * deadline. Comparing integers keeps the
    expression small enough to stay in generated code when filters inline it.
    """
    d = _col(days).cast("bigint") * F.lit(200)
    e = _col(deadline).cast("bigint")
    return (
        F.when(d >= e * F.lit(399), 25)
        .when(d >= e * F.lit(299), 15)
        .when(d >= e * F.lit(199), 10)
        .otherwise(0)
        .cast("int")
    )


def trend_points(trend="behavior_trend") -> Column:
    t = _col(trend)
    return (
        F.when(t == C.SHARP_DECLINE, 20)
        .when(t.isin(C.DECLINING, C.RECENTLY_INACTIVE), 15)
        .otherwise(0)
        .cast("int")
    )


def no_recent_order_points(orders_last="orders_last_90_days") -> Column:
    return F.when(_col(orders_last) == 0, 10).otherwise(0).cast("int")


def single_order_points(total_orders="total_orders") -> Column:
    return F.when(_col(total_orders) == 1, 10).otherwise(0).cast("int")


def recent_loss_points(profit_last="profit_last_90_days") -> Column:
    return F.when(_col(profit_last) < 0, 5).otherwise(0).cast("int")


SCORE_COMPONENTS = (
    ("recency_points", recency_points),
    ("inactivity_points", inactivity_points),
    ("trend_points", trend_points),
    ("no_recent_order_points", no_recent_order_points),
    ("single_order_points", single_order_points),
    ("recent_loss_points", recent_loss_points),
)


def risk_band(score="churn_risk_score", rules: ChurnRules = DEFAULT_RULES) -> Column:
    return _banded(_col(score), rules.band_cuts, rules.band_labels)


def retention_action(score="churn_risk_score", rules: ChurnRules = DEFAULT_RULES) -> Column:
    return _banded(_col(score), rules.band_cuts, rules.action_labels)


def _banded(score: Column, cuts, labels) -> Column:
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(score >= cut, F.lit(label)) if expr is None else expr.when(score >= cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def inactivity_status(days="days_since_last_order", rules: ChurnRules = DEFAULT_RULES) -> Column:
    d = _col(days)
    expr = None
    for cut, label in zip(rules.status_cuts, rules.status_labels):
        expr = F.when(d <= cut, F.lit(label)) if expr is None else expr.when(d <= cut, F.lit(label))
    return expr.otherwise(F.lit(rules.status_labels[-1]))


def churn_flag(score="churn_risk_score", days="days_since_last_order", rules: ChurnRules = DEFAULT_RULES) -> Column:
    return (
        F.when((_col(score) >= rules.churn_score) | (_col(days) > rules.churn_absence_days), 1)
        .otherwise(0)
        .cast("int")
    )


def declining_flag(trend="behavior_trend") -> Column:
    return F.when(_col(trend).isin(*C.NEGATIVE_TRENDS), 1).otherwise(0).cast("int")


def priority_group(rank="retention_priority_rank", rules: ChurnRules = DEFAULT_RULES) -> Column:
    r = _col(rank)
    top, nxt = rules.tier_bounds
    return (
        F.when(r <= top, F.lit(rules.tier_labels[0]))
        .when(r <= nxt, F.lit(rules.tier_labels[1]))
        .otherwise(F.lit(rules.tier_labels[2]))
    )


def month_start(date_col) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(date_col), "month")


def month_offset(later, earlier) -> Column:
    """Whole calendar months between two month starts: 12 x year difference + month difference."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
