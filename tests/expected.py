"""What the churn jobs should return, worked out customer by customer in plain Python.

Nothing here shares code or steps with the library: dates are numbers on a line,
cut points are looked up in sorted lists, and every ratio is an exact fraction.
A customer is a dictionary with every figure that any report shows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

BANDS = ("Healthy", "Low Risk", "Medium Risk", "High Risk", "Critical Risk")
ACTIONS = (
    "Maintain relationship", "Light-touch nurture", "Monitor and re-engage", "Targeted retention offer",
    "Immediate win-back outreach",
)
STATUSES = ("Active", "Watch", "At Risk", "Inactive", "Churned")


def share(top, bottom=1, times=1, places=2):
    """``times * top / bottom`` rounded half away from zero; None if unknown or the divisor is 0."""
    if top is None or not bottom:
        return None
    exact = Fraction(top) * times * 10**places / Fraction(bottom)
    size = int(abs(exact) + Fraction(1, 2))
    return Decimal(size if exact > 0 else -size).scaleb(-places)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def mean(values):
    known = [v for v in values if v is not None]
    return share(sum(known), len(known)) if known else None


def grouped(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[n] for n in names)].append(row)
    return groups


def valid(lines):
    """Each line once, if its customer, order and date are known."""
    once = {tuple(line.items()): line for line in lines}.values()
    return [x for x in once if None not in (x["customer_id"], x["order_id"], x["order_date"])]


def month(day):
    return day.replace(day=1)


def months_between(early, late):
    return 12 * (late.year - early.year) + late.month - early.month


def _period(lines, today, youngest, oldest):
    own = [x for x in lines if youngest <= (today - x["order_date"]).days <= oldest]
    return len({x["order_id"] for x in own}), *(share(total(x[c] for x in own) or 0) for c in ("sales", "profit"))


def _trend(orders, orders_before, sales, sales_before):
    if orders_before and not orders:
        return "Recently Inactive"
    if sales_before > 0:
        change = Fraction(sales) / Fraction(sales_before) - 1
        for label, reached in (("Sharp Decline", change <= Fraction(-1, 2)), ("Declining", change <= Fraction(-1, 5)), ("Growing", change >= Fraction(1, 5))):
            if reached:
                return label
    return "New or Reactivated" if sales > 0 and sales_before == 0 else "Stable"


def _customer(lines, today):
    days = sorted(x["order_date"] for x in lines)
    sales, profit = (total(x[c] for x in lines) for c in ("sales", "profit"))
    c = {
        "customer_id": lines[0]["customer_id"], "customer_name": min((x["customer_name"] for x in lines if x["customer_name"] is not None), default=None),
        "analysis_date": today, "first_order_date": days[0], "last_order_date": days[-1],
        "customer_lifespan_days": (days[-1] - days[0]).days, "days_since_last_order": (today - days[-1]).days,
        "total_orders": len({x["order_id"] for x in lines}), "active_order_days": len(set(days)), "n_lines": len(lines),
        "lifetime_sales": share(sales), "lifetime_profit": share(profit), "avg_line_sales": mean(x["sales"] for x in lines),
        "profit_margin_pct": share(profit, sales, 100),
    }
    orders, silent = c["total_orders"], c["days_since_last_order"]
    c["avg_order_value"] = share(sales, orders)
    c["avg_days_between_orders"] = share(c["customer_lifespan_days"], len(lines) - 1) if len(lines) > 1 else Decimal(90)
    c["expected_reorder_days"] = 90 if orders == 1 else max(30, int(share(c["avg_days_between_orders"], 2, 3, places=0)))
    c["inactivity_ratio"] = share(silent, c["expected_reorder_days"])
    c["customer_segment"] = ("One-Time Customer", "Repeat Customer", "Loyal Customer")[bisect_right([2, 6], orders)]

    latest, before, year = (_period(lines, today, *span) for span in ((0, 90), (91, 180), (0, 365)))
    for kind, now, then in zip(("orders", "sales", "profit"), latest, before):
        c[f"{kind}_last_90_days"], c[f"{kind}_previous_90_days"] = now, then
        c[f"{kind[:-1] if kind == 'orders' else kind}_change_pct"] = share(now - then, then, 100)
    c["orders_last_12_months"], c["sales_last_12_months"] = year[:2]
    c["behavior_trend"] = trend = _trend(latest[0], before[0], latest[1], before[1])

    points = {
        "recency_points": 10 * bisect_right([31, 61, 91, 181], silent),
        "inactivity_points": (0, 10, 15, 25)[bisect_right([Decimal(1), Decimal("1.5"), Decimal(2)], c["inactivity_ratio"])],
        "trend_points": {"Sharp Decline": 20, "Declining": 15, "Recently Inactive": 15}.get(trend, 0),
        "no_recent_order_points": 10 * (latest[0] == 0), "single_order_points": 10 * (orders == 1), "recent_loss_points": 5 * (latest[2] < 0),
    }
    score = sum(points.values())
    level = bisect_right([20, 40, 60, 80], score)
    newest = max(lines, key=lambda x: (x["order_date"], x["order_id"], x.get("line_id") or 0))
    reasons = [name for name, holds in (("score", score >= 60), ("absence", silent > 180)) if holds]
    return c | points | {k: newest[k] for k in ("segment", "region", "state", "city")} | {
        "churn_risk_score": score, "churn_risk_band": BANDS[level], "recommended_retention_action": ACTIONS[level],
        "inactivity_status": STATUSES[bisect_left([30, 60, 90, 180], silent)], "churn_flag": int(bool(reasons)),
        "flag_reason": "both" if len(reasons) == 2 else "".join(reasons), "declining_behavior_flag": int(points["trend_points"] > 0),
    }


def _percentiles(values):
    known = sorted(v for v in values if v is not None)
    return [None if v is None else (bisect_left(known, v) + (bisect_right(known, v) - bisect_left(known, v) + 1) / 2) / len(known) for v in values]


def customers(lines, today=None):
    """All customers of ``lines`` as of ``today``, by default the day of the latest valid line; later lines do not count."""
    lines = [x for x in valid(lines) if today is None or x["order_date"] <= today]
    today = today or max((x["order_date"] for x in lines), default=None)
    found = [_customer(own, today) for own in grouped(lines, "customer_id").values()]
    for kind in ("sales", "profit"):
        for c, place in zip(found, _percentiles([c[f"lifetime_{kind}"] for c in found])):
            c[f"{kind}_percentile"] = place
    for c in found:
        points = 0.55 * c["churn_risk_score"] + 30 * (c["sales_percentile"] or 0) + 15 * (c["profit_percentile"] or 0)
        c["retention_priority_score"] = round(points * 100) / 100
    ladder = sorted({-c["retention_priority_score"] for c in found})
    for c in found:
        c["retention_priority_rank"] = rank = 1 + bisect_left(ladder, -c["retention_priority_score"])
        c["priority_group"] = ("Top 25", "Next 50", "Long Tail")[bisect_left([25, 75], rank)]
    return found


def summary(members):
    """Figures that reports show of a group of customers."""
    figures = {"customer_count": len(members), "churned_customers": sum(c["churn_flag"] for c in members)}
    figures |= {k: total(c[k] for c in members) for k in ("lifetime_sales", "lifetime_profit")}
    figures |= {f"avg_{k}": mean(c[k] for c in members) for k in ("days_since_last_order", "churn_risk_score", "inactivity_ratio", "total_orders")}
    figures["distinct_ranks"] = len({c["retention_priority_rank"] for c in members})
    figures["avg_priority_score"] = sum(c["retention_priority_score"] for c in members) / len(members)
    return figures


def summaries(everyone, *names):
    return [dict(zip(names, key)) | summary(members) for key, members in grouped(everyone, *names).items()]


def headline(everyone):
    def number(name, *values):
        return sum(c[name] in values for c in everyone)

    risky, all_sales = [c for c in everyone if c["churn_risk_score"] >= 60], total(c["lifetime_sales"] for c in everyone)
    at_risk = total(c["lifetime_sales"] for c in risky) or Decimal(0)
    return {
        "total_customers": len(everyone), "active_customers": number("inactivity_status", "Active"),
        "customers_to_watch": number("inactivity_status", "Watch", "At Risk"),
        "inactive_or_churned_customers": number("inactivity_status", "Inactive", "Churned"), "high_risk_customers": len(risky),
        "churned_customers": number("churn_flag", 1), "churn_rate_pct": share(number("churn_flag", 1), len(everyone), 100),
        "total_lifetime_sales": all_sales, "revenue_at_high_risk": at_risk, "revenue_at_high_risk_pct": share(at_risk, all_sales, 100),
        "avg_days_since_last_order": mean(c["days_since_last_order"] for c in everyone),
        "avg_churn_risk_score": mean(c["churn_risk_score"] for c in everyone),
    }


def exposure(everyone):
    rows, all_sales = summaries(everyone, "churn_risk_band", "recommended_retention_action"), total(c["lifetime_sales"] for c in everyone)
    return [r | {"customer_share_pct": share(r["customer_count"], len(everyone), 100), "revenue_share_pct": share(r["lifetime_sales"], all_sales, 100)} for r in rows]


def customer_months(lines):
    """A row for each customer and month with orders, in order of time for each customer."""
    rows = []
    for (customer,), own in grouped(valid(lines), "customer_id").items():
        calendar = defaultdict(list)
        for x in own:
            calendar[month(x["order_date"])].append(x)
        active = sorted(calendar)
        for earlier, now in zip([None, *active], active):
            bought = calendar[now]
            rows.append({
                "customer_id": customer, "order_month": now, "activity_month": now, "first_order_month": active[0], "cohort_month": active[0],
                "previous_order_month": earlier, "monthly_orders": len({x["order_id"] for x in bought}),
                "monthly_sales": share(total(x["sales"] for x in bought)), "monthly_profit": share(total(x["profit"] for x in bought)),
                "gap_months": earlier and months_between(earlier, now), "returned": earlier is not None and (now - earlier).days > 90,
            })
    return rows


def calendar_months(lines):
    rows = []
    for (now,), own in grouped(customer_months(lines), "order_month").items():
        new, returned = sum(r["first_order_month"] == now for r in own), sum(r["returned"] for r in own)
        rows.append({
            "order_month": now, "active_customers": len(own), "new_customers": new, "repeat_customers": len(own) - new, "reactivated_customers": returned,
            "total_orders": sum(r["monthly_orders"] for r in own), "total_sales": total(r["monthly_sales"] for r in own),
            "total_profit": total(r["monthly_profit"] for r in own), "new_share_pct": share(new, len(own), 100),
            "repeat_share_pct": share(len(own) - new, len(own), 100), "reactivated_share_pct": share(returned, len(own), 100),
        })
    return rows


def cohorts(lines):
    rows, months = [], customer_months(lines)
    sizes = {key: len({r["customer_id"] for r in own}) for (key,), own in grouped(months, "cohort_month").items()}
    for (cohort, now), own in grouped(months, "cohort_month", "activity_month").items():
        rows.append({
            "cohort_month": cohort, "activity_month": now, "cohort_period_month": months_between(cohort, now), "cohort_customers": sizes[cohort],
            "active_customers": len(own), "retained_customers": len(own), "inactive_from_cohort": sizes[cohort] - len(own),
            "retention_rate_pct": share(len(own), sizes[cohort], 100),
        })
    return rows
