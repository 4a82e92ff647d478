"""Results do not depend on how the input is ordered or split into partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import cohorts, reports, risk
from lapsewise.sources import order_lines as ol
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module")
def lines(spark):
    return ol.order_lines(spark, data_dir("odd"))


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_order_and_partitioning_do_not_matter(spark, lines, parts):
    shuffled = lines.withColumn("_k", F.xxhash64("line_id", F.lit(parts))).repartition(parts).orderBy("_k").drop("_k")
    for build in (risk.customer_detail, cohorts.monthly_kpis, cohorts.cohort_retention):
        assert as_bag(build(shuffled).collect()) == as_bag(build(lines).collect()), build.__name__


def test_copies_do_not_change_results(spark, lines):
    doubled = lines.unionByName(lines.where(F.col("line_id") % 3 == 0))
    assert as_bag(risk.risk_indicators(doubled).collect()) == as_bag(risk.risk_indicators(lines).collect())
    assert as_bag(reports.kpi_summary(risk.risk_indicators(doubled)).collect()) == as_bag(
        reports.kpi_summary(risk.risk_indicators(lines)).collect()
    )
