"""Twenty-one hand-made lines for nine customers whose expected values pin down every rule boundary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import cohorts, ranking, reports, risk

LINES = """1,A,2020-12-31,100,10,X
2,B,2020-07-04,100,10,X
3,C,2020-07-03,100,10,X
4,D,2020-08-03,40,4,X
4,D,2020-08-03,30,3,X
4,D,2020-08-03,30,3,X
5,D,2020-10-02,50,-5,Y
6,E,2020-10-01,100,-10,X
7,E,2020-11-30,80,10,X
8,F,2020-09-02,100,10,X
9,F,2020-12-01,120,12,X
10,G,2019-01-31,200,20,X
11,G,2019-12-31,200,20,X
12,H,2020-11-01,0,0,X
13,H,2020-11-01,0,0,Y
14,I,2019-01-15,50,5,X
15,I,2019-04-15,50,5,X
16,I,2019-07-15,50,5,X
17,I,2020-01-01,50,5,X
18,I,2020-04-15,50,5,X
19,I,2020-10-31,50,5,X"""

# customer: days, gap, deadline, ratio, trend, score, band, status, flag, priority, rank
EXPECTED = {
    "A": (0, "90.00", 90, "0.00", "New or Reactivated", 10, "Healthy", "Active", 0, 23.83, 9),
    "B": (180, "90.00", 90, "2.00", "Recently Inactive", 90, "Critical Risk", "Inactive", 1, 67.83, 2),
    "C": (181, "90.00", 90, "2.01", "Stable", 85, "Critical Risk", "Churned", 1, 65.08, 3),
    "D": (90, "20.00", 30, "3.00", "Sharp Decline", 70, "High Risk", "At Risk", 1, 60.17, 4),
    "E": (31, "60.00", 90, "0.34", "Declining", 25, "Low Risk", "Watch", 0, 36.25, 6),
    "F": (30, "90.00", 135, "0.22", "Growing", 0, "Healthy", "Active", 0, 35.00, 7),
    "G": (366, "334.00", 501, "0.73", "Stable", 50, "Medium Risk", "Churned", 1, 72.50, 1),
    "H": (60, "0.00", 30, "2.00", "Stable", 35, "Low Risk", "Watch", 0, 25.08, 8),
    "I": (61, "131.00", 197, "0.31", "New or Reactivated", 20, "Low Risk", "At Risk", 0, 51.00, 5),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for i, text in enumerate(LINES.splitlines()):
        order_id, cust, day, sales, profit, city = text.split(",")
        rows.append((i + 1, order_id, cust, cust, dt.date.fromisoformat(day), Decimal(sales), Decimal(profit),
                     "Consumer", "East", "Ohio", city))
    schema = ("line_id bigint, order_id string, customer_id string, customer_name string, order_date date, "
              "sales decimal(18,4), profit decimal(18,4), segment string, region string, state string, city string")
    return spark.createDataFrame(rows, schema)


def test_customer_rules(spark, lines):
    detail = risk.customer_detail(lines)
    base = {r.customer_id: r for r in risk.risk_indicators(lines).collect()}
    prio = {r.customer_id: r for r in ranking.priority_from_detail(detail).collect()}
    from lapsewise.operators.customers import customer_base

    gaps = {r.customer_id: r.avg_days_between_orders for r in customer_base(lines).collect()}
    for cust, (days, gap, deadline, ratio, trend, score, band, status, flag, priority, rank) in EXPECTED.items():
        r = base[cust]
        assert r.days_since_last_order == days, cust
        assert gaps[cust] == Decimal(gap), cust
        assert r.expected_reorder_days == deadline, cust
        assert r.inactivity_ratio == Decimal(ratio), cust
        assert r.behavior_trend == trend, cust
        assert r.churn_risk_score == score, cust
        assert r.churn_risk_band == band, cust
        assert r.inactivity_status == status, cust
        assert r.churn_flag == flag, cust
        assert prio[cust].retention_priority_score == pytest.approx(priority, abs=1e-9), cust
        assert prio[cust].retention_priority_rank == rank, cust


def test_profile_tie_resolves_to_newest_line(lines):
    detail = {r.customer_id: r for r in risk.customer_detail(lines).collect()}
    assert detail["H"].city == "Y"
    assert detail["D"].city == "Y"


def test_kpi_row(lines):
    row = reports.kpi_summary(risk.risk_indicators(lines)).collect()[0]
    got = [row[c] for c in reports.KPI_COLUMNS]
    want = [9, 2, 4, 3, 3, 4, Decimal("44.44"), Decimal("1550.00"), Decimal("350.00"), Decimal("22.58"),
            Decimal("111.00"), Decimal("42.78")]
    assert got == want


def test_reactivations_and_cohort(lines):
    months = cohorts.monthly_kpis(lines).where(F.col("reactivated_customers") > 0)
    got = sorted((r.order_month.isoformat()[:7], r.reactivated_customers) for r in months.collect())
    assert got == [("2019-07", 1), ("2019-12", 1), ("2020-01", 1), ("2020-04", 1), ("2020-10", 1), ("2020-12", 1)]
    cohort = cohorts.cohort_retention(lines).where(F.col("cohort_month") == dt.date(2019, 1, 1))
    rates = sorted((r.cohort_period_month, r.retention_rate_pct) for r in cohort.collect())
    assert rates == [(0, Decimal("100.00"))] + [(k, Decimal("50.00")) for k in (3, 6, 11, 12, 15, 21)]


def test_empty_input_kpis(spark, lines):
    row = reports.kpi_summary(risk.risk_indicators(lines.where(F.lit(False)))).collect()[0]
    assert [row[c] for c in reports.KPI_COLUMNS[:6]] == [0] * 6
    assert all(row[c] is None for c in reports.KPI_COLUMNS[6:])
