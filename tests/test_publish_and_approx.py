"""Views, CSV exports and approximate dashboards checked against the exact jobs."""

from __future__ import annotations

import os

import pytest

from lapsewise import jobs
from lapsewise.plans import exports
from tests.conftest import data_dir


def test_views_return_the_queries(spark):
    d = data_dir("odd")
    counts = {r.view_name: r.row_count for r in jobs.register_churn_views(spark, d, prefix="t_").collect()}
    assert set(counts) == {f"t_{n}" for n in exports.VIEW_NAMES}
    for name in exports.VIEW_NAMES:
        assert counts[f"t_{name}"] == getattr(jobs, name)(spark, d).count(), name
    again = jobs.register_churn_views(spark, d, prefix="t_").count()
    assert again == 9
    kpi = spark.sql("SELECT total_customers FROM t_kpi_summary").first()[0]
    assert kpi == counts["t_customer_base"]


def test_export_round_trip(spark, scratch):
    d = data_dir("odd")
    out = os.path.join(scratch, "reports")
    result = {r.report_name: r.row_count for r in jobs.churn_report_export(spark, d, out).collect()}
    assert set(result) == set(exports.REPORT_NAMES)
    assert result["customer_detail"] == jobs.customer_detail(spark, d).count()
    assert result["kpi_summary"] == 1
    back = spark.read.option("header", True).csv(os.path.join(out, "kpi_summary")).first()
    kpi = jobs.kpi_summary(spark, d).first()
    assert int(back["total_customers"]) == kpi.total_customers
    assert back["total_lifetime_sales"] == str(kpi.total_lifetime_sales)
    text = spark.read.text(os.path.join(out, "action_summary")).collect()
    assert not any("E" in r.value.split(",", 1)[-1] for r in text[1:])


def test_approx_active_customers_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {r.order_month: r.active_customers for r in jobs.monthly_kpis(spark, d).collect()}
    approx = {r.order_month: r.approx_active_customers for r in jobs.approx_monthly_active_customers(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_percentiles_close_and_monotone(spark, folder):
    d = data_dir(folder)
    exact = jobs.value_percentiles(spark, d).toPandas().set_index("customer_id").sort_index()
    approx = jobs.approx_value_percentiles(spark, d).toPandas().set_index("customer_id").sort_index()
    life = jobs.customer_lifetime(spark, d).toPandas().set_index("customer_id").sort_index()
    for col, value in (("sales_percentile", "lifetime_sales"), ("profit_percentile", "lifetime_profit")):
        both = exact[col].notna()
        assert (approx[col].isna() == ~both).all()
        assert (approx[col][both] - exact[col][both]).abs().max() <= 0.01
        frame = life[[value]].join(approx[[col]]).dropna().sort_values(value)
        assert frame[col].is_monotonic_increasing
        assert (frame.groupby(value)[col].nunique() == 1).all()
