"""Physical plans: no Python in the hot path, no global windows over customers, pruned scans."""

from __future__ import annotations

import re

import pytest

from lapsewise import jobs
from tests.conftest import data_dir

CUSTOMER_JOBS = [
    "risk_indicators", "customer_detail", "kpi_summary", "segment_summary", "monthly_kpis", "cohort_retention",
    "order_sequence", "latest_profile", "risk_snapshot_history", "order_totals",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CUSTOMER_JOBS)
def test_no_python_and_no_global_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert not re.search(r"Window \[.*\], \[\]", line), line


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(jobs.kpi_summary(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "PushedFilters: [IsNot" in scan
        read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
        assert "product_name" not in read and "postal_code" not in read and "loaded_at" not in read
