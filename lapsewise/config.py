"""Business rules of the churn model, gathered in one frozen object.

Every threshold and label that decides a customer's score, band, status or
outreach tier lives here, so a team can review or override the rules in one
place and every job (current, as-of, month-end backfill, streaming alerts)
applies the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ChurnRules:
    # Period windows in days of age (analysis date minus order date), inclusive.
    last_period_days: int = 90
    previous_period_days: int = 180
    twelve_month_days: int = 365

    # Reorder deadline: one-order customers, default mean gap, multiplier, floor.
    single_order_deadline: int = 90
    default_gap_days: str = "90.00"
    deadline_multiplier: str = "1.5"
    deadline_floor: int = 30

    # Trend cut points on the exact sales ratio (last - previous) / previous.
    sharp_decline_ratio: str = "-0.50"
    decline_ratio: str = "-0.20"
    growth_ratio: str = "0.20"

    # Score bands (lower bounds, highest first) and their actions.
    band_cuts: tuple = (80, 60, 40, 20)
    band_labels: tuple = ("Critical Risk", "High Risk", "Medium Risk", "Low Risk", "Healthy")
    action_labels: tuple = (
        "Immediate win-back outreach",
        "Targeted retention offer",
        "Monitor and re-engage",
        "Light-touch nurture",
        "Maintain relationship",
    )
    high_risk_bands: tuple = ("High Risk", "Critical Risk")

    # Inactivity status by days since the last order (upper bounds).
    status_cuts: tuple = (30, 60, 90, 180)
    status_labels: tuple = ("Active", "Watch", "At Risk", "Inactive", "Churned")

    # Churn flag: score at or above, or absence longer than.
    churn_score: int = 60
    churn_absence_days: int = 180

    # Monthly reactivation: month start more than this many days after the previous one.
    reactivation_days: int = 90

    # Outreach priority weights and tier bounds on the dense rank.
    priority_risk_weight: float = 0.55
    priority_sales_weight: float = 30.0
    priority_profit_weight: float = 15.0
    tier_bounds: tuple = (25, 75)
    tier_labels: tuple = ("Top 25", "Next 50", "Long Tail")


DEFAULT_RULES = ChurnRules()

# Purchase-frequency labels by lifetime distinct orders.
ONE_TIME = "One-Time Customer"
REPEAT = "Repeat Customer"
LOYAL = "Loyal Customer"

# Behaviour trend labels.
RECENTLY_INACTIVE = "Recently Inactive"
SHARP_DECLINE = "Sharp Decline"
DECLINING = "Declining"
GROWING = "Growing"
NEW_OR_REACTIVATED = "New or Reactivated"
STABLE = "Stable"
NEGATIVE_TRENDS = (SHARP_DECLINE, DECLINING, RECENTLY_INACTIVE)
