"""Month-end backfill agrees with the direct as-of computation; laws of the history reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewise import jobs
from lapsewise.sources import order_lines as ol
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module")
def odd_lines(spark):
    return ol.order_lines(spark, data_dir("odd"))


def test_monthly_kpis_as_loaded_law(spark):
    d = data_dir("sf0.01")
    everything = jobs.monthly_kpis_as_loaded(spark, d, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert as_bag(everything) == as_bag(jobs.monthly_kpis(spark, d).collect())


def test_kpis_match_segment_summary(spark):
    d = data_dir("odd")
    kpi = jobs.kpi_summary(spark, d).collect()[0]
    seg = jobs.segment_summary(spark, d).agg(F.sum("customer_count"), F.sum("lifetime_sales")).first()
    assert seg[0] == kpi.total_customers and seg[1] == kpi.total_lifetime_sales
    assert jobs.churned_customers(spark, d).count() == kpi.churned_customers


def test_load_cutoff_is_an_instant(spark):
    d = data_dir("odd")
    lines = ol.order_lines(spark, d)
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    before = lines.where(F.col("loaded_at") < F.lit(cut)).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = jobs.monthly_kpis_as_loaded(spark, d).agg(F.sum("total_orders")).first()[0]
        again = lines.where(F.col("loaded_at") < F.lit(cut)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == again and got is not None
