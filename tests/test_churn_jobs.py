"""The churn jobs return what a plain calculation over the same order lines gives.

Run on the medium tables and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

import pytest

from lapsewise import jobs
from lapsewise.operators import churn_sql
from tests import expected as E
from tests.conftest import as_bag, assert_same_rows, data_dir, duck_rows

STAR_TABLES = ("lineitem", "orders", "part", "customer", "nation", "region")
SOURCES = {
    "lines": ("SELECT * FROM order_lines", ("order_lines",)),
    "loaded": ("SELECT * FROM order_lines WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'", ("order_lines",)),
    "changed": (churn_sql.APPLY_ORDER_LINE_CHANGES_SQL, ("order_lines", "order_line_changes")),
    # Every row of the stand-in lines counts, equal ones too; a number tells them apart.
    "star": (f"SELECT row_number() OVER () AS line_id, * FROM ({churn_sql.STAR_ORDER_LINES_SQL})", STAR_TABLES),
}


@lru_cache(maxsize=4)
def lines_of(folder, source="lines"):
    names, rows = duck_rows(data_dir(folder), *SOURCES[source])
    return [dict(zip(names, row)) for row in rows]


@lru_cache(maxsize=8)
def customers_of(folder, source="lines", today=None):
    return E.customers(lines_of(folder, source), today)


def sequence(folder):
    rows = []
    for own in E.grouped(E.valid(lines_of(folder)), "customer_id").values():
        own.sort(key=lambda x: (x["order_date"], x["order_id"], x["line_id"]))
        rows += [x | {"previous_order_date": before and before["order_date"]} for before, x in zip([None, *own], own)]
    return rows


def restated(folder):
    before, after = ({c["customer_id"]: c for c in customers_of(folder, s)} for s in ("lines", "changed"))
    rows = []
    for customer in before.keys() | after.keys():
        row = {"customer_id": customer}
        for when, side in (("before", before), ("after", after)):
            known = side.get(customer, {})
            row |= {f"{name}_{when}": known.get(f) for name, f in (("band", "churn_risk_band"), ("score", "churn_risk_score"), ("lifetime_sales", "lifetime_sales"))}
        rows.append(row)
    return [r for r in rows if r["band_before"] != r["band_after"]]


def moved(folder):
    then = {c["customer_id"]: c["churn_risk_band"] for c in customers_of(folder, today=dt.date(2024, 6, 30))}
    now = [{"from_band": then.get(c["customer_id"]), "to_band": c["churn_risk_band"]} for c in customers_of(folder, today=dt.date(2024, 12, 31))]
    return [{"from_band": a, "to_band": b, "customers": len(rows)} for (a, b), rows in E.grouped(now, "from_band", "to_band").items()]


def chosen(test):
    return lambda folder: [c for c in customers_of(folder) if test(c)]


def known_first(value):
    return (value is None, -(value or 0))


WANTED = {
    **dict.fromkeys((
        "customer_lifetime", "customer_base", "period_activity", "behavior_trend", "risk_indicators", "churn_score_breakdown",
        "latest_profile", "customer_detail", "value_percentiles", "priority_list"), customers_of),
    "order_sequence": sequence,
    "order_gaps": chosen(lambda c: c["n_lines"] > 1),
    "critical_customers": chosen(lambda c: c["churn_risk_score"] >= 80),
    "churned_customers": chosen(lambda c: c["churn_flag"]),
    "declining_customers": chosen(lambda c: c["declining_behavior_flag"]),
    "kpi_summary": lambda f: [E.headline(customers_of(f))],
    "current_kpi_summary": lambda f: [E.headline(customers_of(f, "changed"))],
    "star_kpi_summary": lambda f: [E.headline(customers_of(f, "star"))],
    "as_of_kpi_summary": lambda f: [{"as_of": dt.date(2024, 6, 30)} | E.headline(customers_of(f, today=dt.date(2024, 6, 30)))],
    "segment_summary": lambda f: E.summaries(customers_of(f), "customer_segment", "churn_risk_band", "inactivity_status", "recommended_retention_action"),
    "risk_by_region": lambda f: E.summaries(customers_of(f), "region", "churn_risk_band"),
    "frequency_mix": lambda f: E.summaries(customers_of(f), "customer_segment"),
    "inactivity_breakdown": lambda f: E.summaries(customers_of(f), "inactivity_status"),
    "priority_group_summary": lambda f: E.summaries(customers_of(f), "priority_group"),
    "risk_band_exposure": lambda f: E.exposure(customers_of(f)),
    "restatement_impact": restated,
    "band_migration": moved,
    "customer_months": lambda f: E.customer_months(lines_of(f)),
    "customer_month_history": lambda f: E.customer_months(lines_of(f)),
    "monthly_activity": lambda f: E.customer_months(lines_of(f)),
    "first_purchase": lambda f: [r for r in E.customer_months(lines_of(f)) if r["previous_order_month"] is None],
    "reactivation_events": lambda f: [r for r in E.customer_months(lines_of(f)) if r["returned"]],
    "monthly_kpis": lambda f: E.calendar_months(lines_of(f)),
    "monthly_kpis_as_loaded": lambda f: E.calendar_months(lines_of(f, "loaded")),
    "retention_trend": lambda f: E.calendar_months(lines_of(f)),
    "cohort_activity": lambda f: E.cohorts(lines_of(f)),
    "cohort_retention": lambda f: E.cohorts(lines_of(f)),
    "cohort_sizes": lambda f: [r for r in E.cohorts(lines_of(f)) if r["cohort_period_month"] == 0],
}

ORDERED = {
    "segments_by_risk": lambda f: sorted(WANTED["segment_summary"](f), key=lambda r: (
        -r["avg_churn_risk_score"], r["customer_segment"], r["churn_risk_band"], r["inactivity_status"], r["recommended_retention_action"])),
    "top_at_risk": lambda f: sorted(customers_of(f), key=lambda c: (
        -c["churn_risk_score"], c["lifetime_sales"] is not None, -(c["lifetime_sales"] or 0), c["customer_id"]))[:20],
    "top_revenue_at_risk": lambda f: sorted(chosen(lambda c: c["churn_risk_score"] >= 60)(f), key=lambda c: (*known_first(c["lifetime_sales"]), c["customer_id"]))[:10],
    "top_priorities": lambda f: sorted(customers_of(f), key=lambda c: (c["retention_priority_rank"], *known_first(c["lifetime_sales"]), c["customer_id"]))[:10],
}


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WANTED)
def test_rows(spark, folder, name):
    columns, got = _rows(getattr(jobs, name)(spark, data_dir(folder)))
    got, want = as_bag(got), as_bag(WANTED[name](folder), columns)
    assert not want - got and not got - want, (list((want - got).items())[:3], list((got - want).items())[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORDERED)
def test_rows_in_order(spark, folder, name):
    columns, got = _rows(getattr(jobs, name)(spark, data_dir(folder)))
    assert [list(as_bag([r])) for r in got] == [list(as_bag([r], columns)) for r in ORDERED[name](folder)]


def test_actions_in_order_of_risk(spark):
    rows = jobs.action_summary(spark, data_dir("sf0.01")).collect()
    want = {r["recommended_retention_action"]: r for r in E.summaries(customers_of("sf0.01"), "recommended_retention_action")}
    assert [r.recommended_retention_action for r in rows] == sorted(want, key=lambda a: (-want[a]["avg_churn_risk_score"], a))
    for r in rows:
        for column in r.asDict().keys() - {"recommended_retention_action"}:
            assert float(r[column]) == pytest.approx(float(want[r.recommended_retention_action][column]), abs=0.0101), column


@pytest.mark.parametrize("periods", [None, [0, 2, 11, 500]])
def test_retention_matrix(spark, periods):
    from lapsewise.operators import cohorts

    folder = data_dir("sf0.01")
    got = jobs.retention_matrix(spark, folder) if periods is None else cohorts.retention_matrix(jobs.cohort_retention(spark, folder), periods)
    cells = {(r["cohort_month"], r["cohort_period_month"]): r["retention_rate_pct"] for r in E.cohorts(lines_of("sf0.01"))}
    offsets = sorted({o for _, o in cells}) if periods is None else periods
    assert got.columns == ["cohort_month", *(f"month_{o}" for o in offsets)]
    assert [tuple(r) for r in got.collect()] == [(c, *(cells.get((c, o)) for o in offsets)) for c in sorted({c for c, _ in cells})]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["analysis_date", "order_totals", "repeated_lines", "order_line_violations", "star_order_lines", "apply_order_line_changes"])
def test_matches_sql(spark, folder, name):
    tables = STAR_TABLES if name.startswith("star_") else ("order_lines", "order_line_changes")
    columns, rows = duck_rows(data_dir(folder), getattr(churn_sql, name.upper() + "_SQL"), tables)
    assert_same_rows(getattr(jobs, name)(spark, data_dir(folder)), columns, rows)
