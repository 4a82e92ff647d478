"""Streams fed in two phases with a restart in between end equal to one batch run over everything."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lapsewise import jobs
from lapsewise.sources import changes, raw_exports
from lapsewise.sources import order_lines as ol
from lapsewise.streaming import incremental
from tests.conftest import as_bag, data_dir, duck_rows

MONTHLY_TOTALS_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_lines
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS total_orders,
       round(sum(sales), 2)::DECIMAL(18,2) AS total_sales, round(sum(profit), 2)::DECIMAL(18,2) AS total_profit
FROM v GROUP BY 1
"""


def _split(table_path: str, parts: int = 4):
    """Slices of the stored table, in stored order, as separate Parquet files."""
    t = pq.read_table(table_path)
    n = len(t)
    step = (n + parts - 1) // parts
    return [t.slice(i * step, step) for i in range(parts)]


def _feed_and_run(run, table_path: str):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    pieces = _split(table_path)
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(src, f"part-{i}.parquet"))
    run(src, work)
    for i, piece in enumerate(pieces[2:], start=2):
        pq.write_table(piece, os.path.join(src, f"part-{i}.parquet"))
    return run(src, work)


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_monthly_totals_after_restart(spark, folder):
    result = _feed_and_run(
        lambda src, work: incremental.stream_monthly_totals(spark, src, work, files_per_batch=1),
        os.path.join(folder, "order_lines.parquet"),
    )
    cols, rows = duck_rows(folder, MONTHLY_TOTALS_SQL)
    assert as_bag(result.select(*cols).collect()) == as_bag(rows)


def test_customer_lifetime_after_restart(spark, folder):
    result = _feed_and_run(
        lambda src, work: incremental.stream_customer_lifetime(spark, src, work, files_per_batch=1),
        os.path.join(folder, "order_lines.parquet"),
    )
    want = jobs.customer_lifetime(spark, folder)
    assert as_bag(result.select(*want.columns).collect()) == as_bag(want.collect())


def test_clean_lines_after_restart(spark, folder):
    result = _feed_and_run(
        lambda src, work: incremental.stream_clean_order_lines(spark, src, work, files_per_batch=1),
        os.path.join(folder, "orders_raw.parquet"),
    )
    clean, quarantine = result
    raw = raw_exports.orders_raw(spark, folder)
    assert as_bag(clean.collect()) == as_bag(raw_exports.clean_lines_from(raw).select(*clean.columns).collect())
    rejects = raw_exports.rejects_from(raw)
    assert as_bag(quarantine.select(*rejects.columns).collect()) == as_bag(rejects.collect())


def test_change_feed_after_restart(spark, folder):
    lines = ol.distinct_lines(ol.order_lines(spark, folder))
    result = _feed_and_run(
        lambda src, work: incremental.stream_apply_changes(spark, lines, src, work, files_per_batch=1),
        os.path.join(folder, "order_line_changes.parquet"),
    )
    want = changes.apply_changes(ol.order_lines(spark, folder), changes.order_line_changes(spark, folder))
    assert as_bag(result.collect()) == as_bag(want.select(*result.columns).collect())


def test_risk_alerts_name_high_risk_customers(spark, folder):
    result = _feed_and_run(
        lambda src, work: incremental.stream_risk_alerts(spark, src, work, files_per_batch=1, buckets=4),
        os.path.join(folder, "order_lines.parquet"),
    )
    rows = result.collect()
    assert rows, "some customer reaches a high band"
    assert all(r.churn_risk_band in ("High Risk", "Critical Risk") for r in rows)
    assert all(r.previous_band not in ("High Risk", "Critical Risk") for r in rows)
    once_per_batch = result.groupBy("batch_id", "customer_id").count().where("count > 1").count()
    assert once_per_batch == 0


def test_alert_scores_equal_batch_scores(spark, folder):
    work = tempfile.mkdtemp(prefix="stream-work-")
    incremental.stream_risk_alerts(spark, os.path.join(folder, "order_lines.parquet"), work, buckets=4)
    recorded = spark.read.parquet(os.path.join(work, "bands")).select("customer_id", "churn_risk_band")
    from lapsewise.operators import risk

    want = risk.risk_indicators(ol.order_lines(spark, folder)).select("customer_id", "churn_risk_band")
    assert as_bag(recorded.collect()) == as_bag(want.collect())


def test_a_stop_while_writing_loses_nothing(spark, folder, monkeypatch):
    """The third write is cut off after its files and before its end; folding starts after two batches."""
    source, work, writes = os.path.join(folder, "order_lines.parquet"), tempfile.mkdtemp(prefix="stream-work-"), []
    src = tempfile.mkdtemp(prefix="stream-src-")
    for i, piece in enumerate(_split(source, 6)):
        pq.write_table(piece, os.path.join(src, f"part-{i}.parquet"))
    parts = incremental.stored_parts

    def stopping(spark, table):
        snapshot, batches, number = parts(spark, table)
        writes.append(number)
        if len(writes) == 3:
            spark.range(5).write.parquet(f"{table}/batches/{number}")
            os.remove(f"{table}/batches/{number}/_SUCCESS")
            raise OSError("stopped for the test")
        return snapshot, batches, number

    monkeypatch.setattr(incremental, "MOST_BATCHES", 2)
    monkeypatch.setattr(incremental, "stored_parts", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        incremental.stream_customer_lifetime(spark, src, work, files_per_batch=1)
    got = incremental.stream_customer_lifetime(spark, src, work, files_per_batch=1)
    want = jobs.customer_lifetime(spark, folder)
    assert as_bag(got.select(*want.columns).collect()) == as_bag(want.collect())
    assert parts(spark, f"{work}/customers")[0] is not None


def test_empty_tables_give_no_rows(spark, folder):
    empty = tempfile.mkdtemp(prefix="stream-src-")
    for name in ("order_lines", "orders_raw"):
        pq.write_table(pq.read_table(os.path.join(folder, f"{name}.parquet")).slice(0, 0), os.path.join(empty, f"{name}.parquet"))
    for job in (jobs.stream_customer_lifetime, jobs.stream_monthly_totals, jobs.stream_clean_order_lines):
        assert job(spark, empty).collect() == []
