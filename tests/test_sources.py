"""Generic sources: mapping any transaction table to order lines, and reading relations by format."""

from __future__ import annotations

import os

import pytest

from lapsewise.operators import reports, risk
from lapsewise.sources import order_lines as ol
from tests.conftest import data_dir


def test_mapping_a_foreign_table(spark):
    # Made-up transactions with their own column names and text-typed money.
    rows = [("T1", "c-1", "Ann", "2024-01-05", "10.50", "1.25", "Retail", "West", "Utah", "Provo"),
            ("T2", "c-1", "Ann", "2024-03-01", "4.00", "-0.75", "Retail", "West", "Utah", "Ogden"),
            ("T3", "c-2", "Bo", "2024-02-10", "7.10", "0.10", "Trade", "East", "Ohio", "Akron")]
    cols = ["tx", "cust", "nm", "day", "amount", "margin", "seg", "reg", "st", "town"]
    table = spark.createDataFrame(rows, cols)
    mapping = {"order_id": "tx", "customer_id": "cust", "customer_name": "nm", "order_date": "day",
               "sales": "amount", "profit": "margin", "segment": "seg", "region": "reg", "state": "st", "city": "town"}
    lines = ol.as_order_lines(table, mapping)
    assert dict(lines.dtypes)["sales"] == "decimal(18,4)" and dict(lines.dtypes)["order_date"] == "date"
    kpi = reports.kpi_summary(risk.risk_indicators(lines)).first()
    assert kpi.total_customers == 2 and str(kpi.total_lifetime_sales) == "21.60"
    with pytest.raises(ValueError):
        ol.as_order_lines(table, {k: v for k, v in mapping.items() if k != "city"})


def test_read_relation_by_format(spark, scratch):
    lines = ol.order_lines(spark, data_dir("sf0.001"))
    path = os.path.join(scratch, "lines_csv")
    lines.select("line_id", "customer_id").write.mode("overwrite").option("header", True).csv(path)
    back = ol.read_relation(spark, path, "csv", header=True)
    assert back.count() == lines.count()
    lines.createOrReplaceTempView("lines_for_read_test")
    assert ol.read_relation(spark, "lines_for_read_test").count() == lines.count()


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    lines = ol.order_lines(spark, data_dir("sf0.001"))
    monkeypatch.setattr(ol, "LINES_PER_TASK", 100)
    per_task = ol.valid_lines(lines).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(per_task) == -(-lines.count() // 100)
    assert max(per_task) < 300
    assert sum(per_task) == lines.where(ol.has_keys()).select("line_id").distinct().count()
    assert ol.valid_lines(lines, size=250).rdd.getNumPartitions() == 3
