"""The dashboard refresh, its CSV reports and the reconciliation of exports."""

from __future__ import annotations

import csv
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lapsewise import jobs
from lapsewise.plans import exports, refresh
from lapsewise.sources import changes, publish, raw_exports, reconciliation, storage
from tests.conftest import as_bag, data_dir


def _cells(folder):
    """(header, rows) of a CSV folder as text, read without Spark."""
    rows, header = [], None
    for name in glob.glob(f"{folder}/part-*.csv"):
        with open(name, newline="", encoding="utf-8") as source:
            header, *own = list(csv.reader(source)) or [header]
            rows += own
    return header, sorted(rows)


def _as_text(df):
    shown = publish.csv_ready(df).select(*(F.col(c).cast("string") for c in df.columns)).collect()
    return df.columns, sorted(["" if v is None else v for v in row] for row in shown)


def test_refresh_twice(spark, scratch):
    folder, path = data_dir("sf0.001"), os.path.join(scratch, "dashboard")
    raw, feed = raw_exports.orders_raw(spark, folder), changes.order_line_changes(spark, folder)
    # Made-up padding: the feed may write customer ids in another way than the exports.
    padded = feed.withColumn("customer_id", F.expr("if(change_id % 2 = 0, concat(' ', lower(customer_id), ' '), customer_id)"))
    first = refresh.dashboard_refresh(raw, feed, path).collect()
    os.makedirs(f"{path}/2")  # a refresh that stopped before its marker
    assert [tuple(r) for r in refresh.read_dashboard(spark, path).collect()] == [tuple(r) for r in first]
    again = refresh.dashboard_refresh(raw.unionByName(raw), padded, path)
    assert storage.latest_release(spark, path) == 3 and [tuple(r) for r in again.collect()] == [tuple(r) for r in first]

    current = spark.read.parquet(f"{path}/3/current_order_lines")
    gone = changes.latest_changes(feed).where("op = 'D'")
    assert current.join(gone, "line_id", "left_semi").count() == 0
    assert as_bag(spark.read.parquet(f"{path}/3/quarantine").collect()) == as_bag(jobs.raw_line_rejects(spark, folder).collect())
    for name, report in exports.churn_reports(current).items():
        assert _cells(f"{path}/3/reports/{name}") == _as_text(report), name


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, scratch):
    """Names are made up to hold what CSV has to quote."""
    names = [" two  blanks ", 'a "quoted" one', "comma, inside", "line\nbreak", "back\\slash", 'ends with "']
    rows = spark.createDataFrame([(n, Decimal(i)) for i, n in enumerate(names)], "name string, amount decimal(18,2)")
    path = os.path.join(scratch, "quoted")
    assert publish.export_csv(rows, path) == len(names)
    assert _cells(path) == _as_text(rows)


def test_reconciliation(spark):
    shape = "line_id long, customer_id string, city string, sales decimal(18,4), source_file string"
    exported = spark.createDataFrame([
        (1, "AB-1", "Dalva", Decimal("1.5"), "f"), (2, "AB-2", None, None, "f"), (3, "AB-3", "Zélwal", Decimal(2), "g"), (4, None, "x y", Decimal(0), "g")], shape)
    loaded = spark.createDataFrame([
        (1, " ab-1 ", "Dalva ", Decimal("1.5000")), (1, " ab-1 ", "Dalva ", Decimal("1.5000")), (2, "AB-2", "  ", Decimal(0)), (4, None, "x  y", Decimal(0)), (9, "only", "here", None)],
        "line_id long, customer_id string, city string, sales decimal(18,4)")
    assert as_bag(reconciliation.differences(exported, loaded).collect()) == as_bag([
        (2, "sales", "f", None, "0.0000"), (3, "line_id", "g", "3", None), (4, "city", "g", "x y", "x  y")])


def test_exports_equal_to_loaded_lines_have_no_differences(spark):
    clean = raw_exports.clean_lines_from(raw_exports.orders_raw(spark, data_dir("odd")))
    assert reconciliation.differences(clean, clean.drop("source_file")).count() == 0
    found = jobs.export_reconciliation(spark, data_dir("odd"))
    assert found.count() == found.select("line_id", "column_name").distinct().count() > 0
