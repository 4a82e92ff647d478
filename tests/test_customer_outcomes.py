"""Sales movements, repeat purchases and what followed a score, against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from lapsewise import jobs
from lapsewise.operators import churn_sql, revenue
from tests import expected as E
from tests.conftest import as_bag, assert_same_rows, data_dir, duck_rows

DAY = dt.timedelta(days=1)


def _lines(folder):
    names, rows = duck_rows(data_dir(folder), "SELECT * FROM order_lines")
    return E.valid([dict(zip(names, row)) for row in rows])


def _quarter(day):
    return day.year * 4 + (day.month - 1) // 3


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revenue_bridge(spark, folder):
    lines, sales = _lines(folder), defaultdict(dict)
    for x in lines:
        own, at = sales[x["customer_id"]], _quarter(x["order_date"])
        own[at] = own.get(at, 0) + (x["sales"] or 0)
    rows = []
    for at in range(min(_quarter(x["order_date"]) for x in lines), max(_quarter(x["order_date"]) for x in lines) + 1):
        row = dict.fromkeys(revenue.AMOUNTS, Decimal(0))
        for own in sales.values():
            now, before = own.get(at), own.get(at - 1)
            row["opening_sales"] += before or 0
            row["closing_sales"] += now or 0
            if now is None:
                row["lost_sales"] += before or 0
            elif before is None:
                row["new_sales" if min(own) == at else "reactivated_sales"] += now
            else:
                row["expansion_sales" if now > before else "contraction_sales"] += abs(now - before)
        kept = row["opening_sales"] + row["expansion_sales"] - row["contraction_sales"] - row["lost_sales"]
        assert kept + row["new_sales"] + row["reactivated_sales"] == row["closing_sales"]
        rows.append((dt.date(at // 4, at % 4 * 3 + 1, 1), *row.values(), E.share(kept, row["opening_sales"], 100)))
    assert as_bag(jobs.revenue_retention_bridge(spark, data_dir(folder)).collect()) == as_bag(rows)


def test_quarters_without_sales_and_no_lines(spark):
    rows = [(1, "a", "o1", dt.date(2023, 1, 5), Decimal(10)), (2, "a", "o2", dt.date(2023, 12, 5), None)]
    lines = spark.createDataFrame(rows, "line_id long, customer_id string, order_id string, order_date date, sales decimal(18,4)")
    bridge = revenue.revenue_retention_bridge(lines).orderBy("quarter_start").collect()
    assert [(r["opening_sales"], r["lost_sales"], r["closing_sales"], r["net_retention_pct"]) for r in bridge] == [(0, 0, 10, None), (10, 10, 0, 0), (0, 0, 0, None), (0, 0, 0, None)]
    assert revenue.revenue_retention_bridge(lines.limit(0)).count() == revenue.repurchase_curve(lines.limit(0)).count() == 0


def test_repurchase_curve(spark):
    lines = _lines("odd")
    today, waits = max(x["order_date"] for x in lines), defaultdict(list)
    for own in E.grouped(lines, "customer_id").values():
        days = sorted({x["order_date"] for x in own})
        for day, after in zip(days, days[1:] + [None]):
            orders = len({x["order_id"] for x in own if x["order_date"] <= day})
            label = "One-Time Customer" if orders == 1 else "Repeat Customer" if orders < 6 else "Loyal Customer"
            waits[label].append((((after or today) - day).days, after is not None))
    found = {(r["customer_segment"], r["wait_days"]): r for r in jobs.repurchase_curve(spark, data_dir("odd")).collect()}
    assert found.keys() == {(label, days) for label, own in waits.items() for days, ended in own if ended}
    for label, own in waits.items():
        away = 1.0
        for days in sorted({days for days, ended in own if ended}):
            row, waiting = found[label, days], sum(w >= days for w, _ in own)
            away *= 1 - own.count((days, True)) / waiting
            assert (row["waiting"], row["returned"]) == (waiting, own.count((days, True)))
            assert math.isclose(row["return_probability"], 1 - away, abs_tol=1e-9)


def _bought(lines, day):
    """customer_id: sales in the 90 days after ``day``."""
    bought = defaultdict(Decimal)
    for x in lines:
        if day < x["order_date"] <= day + 90 * DAY:
            bought[x["customer_id"]] += x["sales"] or 0
    return bought


def test_score_backtest(spark):
    lines = _lines("sf0.001")
    days, rows = [x["order_date"] for x in lines], []
    day = min(days)
    while day <= max(days) - 90 * DAY:
        if (day + DAY).day == 1:
            bought = _bought(lines, day)
            for (band,), own in E.grouped(E.customers(lines, day), "churn_risk_band").items():
                lapsed = [c for c in own if c["customer_id"] not in bought]
                sales = sum((bought[c["customer_id"]] for c in own if c not in lapsed), Decimal(0))
                rows.append((day, band, len(own), len(lapsed), E.share(len(lapsed), len(own), 100), E.share(sales)))
        day += DAY
    assert as_bag(jobs.risk_score_backtest(spark, data_dir("sf0.001")).collect()) == as_bag(rows)


def test_revenue_bridge_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(jobs.revenue_retention_bridge(spark, folder), *duck_rows(folder, churn_sql.REVENUE_RETENTION_BRIDGE_SQL))


def test_churn_drivers(spark):
    lines = _lines("odd")
    flags = {c["customer_id"]: c["churn_flag"] for c in E.customers(lines)}
    having = defaultdict(set)
    for customer, own in E.grouped(lines, "customer_id").items():
        first = [x for x in own if x["order_date"] == min(y["order_date"] for y in own)]
        traits = {(t, x[t]) for t in ("category", "region", "segment", "ship_mode") for x in first if x[t] is not None}
        traits.add(("discounted", "yes" if any((x["discount"] or 0) > 0 for x in first) else "no"))
        for a in traits:
            having[*a, None, None].add(customer[0])
            for b in traits:
                if a[0] < b[0]:
                    having[*a, *b].add(customer[0])
    rows, churned = [], sum(flags.values())
    for key, own in having.items():
        gone = sum(flags[c] for c in own)
        rows.append((*key, len(own), gone, E.share(gone, len(own), 100), E.share(gone * len(flags) - len(own) * churned, len(flags))))
    assert as_bag(jobs.churn_drivers(spark, data_dir("odd")).collect()) == as_bag(rows)
