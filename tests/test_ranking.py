"""Global ranks computed without a single-partition window agree with pandas on whole tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from lapsewise import jobs
from lapsewise.operators import ranking
from tests.conftest import data_dir


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_percentiles_match_pandas(spark, buckets):
    from lapsewise.operators.customers import customer_lifetime
    from lapsewise.sources.order_lines import order_lines

    life = customer_lifetime(order_lines(spark, data_dir("odd")))
    got = ranking.value_percentiles_from(life, buckets=buckets).toPandas().set_index("customer_id").sort_index()
    base = life.select("customer_id", "lifetime_sales", "lifetime_profit").toPandas().set_index("customer_id").sort_index()
    for col, out in (("lifetime_sales", "sales_percentile"), ("lifetime_profit", "profit_percentile")):
        want = base[col].astype(float).rank(pct=True)
        assert np.allclose(got[out].astype(float), want, equal_nan=True, rtol=0, atol=1e-15)


def test_percentiles_with_heavy_ties(spark):
    # Made-up values: a third of the rows share one value, plus nulls.
    rows = [(f"c{i}", 5.0 if i % 3 == 0 else (None if i % 17 == 0 else float(i % 11))) for i in range(600)]
    df = spark.createDataFrame(rows, "customer_id string, v double")
    got = ranking.percentile_of(df, "v", "p", buckets=7).toPandas().set_index("customer_id").sort_index()
    want = pd.Series({k: v for k, v in rows}).sort_index().rank(pct=True)
    assert np.allclose(got["p"].astype(float), want.astype(float), equal_nan=True, atol=1e-15)


def _share_at_or_below(values):
    """Each value's mean rank among equals, as a share of all known values; 0 for an unknown one."""
    known = sorted(v for v in values if v is not None)
    return [0.0 if v is None else (bisect_left(known, v) + 1 + bisect_right(known, v)) / 2 / len(known) for v in values]


def test_priority_list_follows_the_weights(spark):
    """55 points for churn risk (0 to 100), 30 for the place by sales, 15 for the place by profit; equal scores share a rank."""
    d = data_dir("sf0.01")
    rows = jobs.priority_list(spark, d).collect()
    assert len(rows) == jobs.customer_detail(spark, d).count()
    places = zip(rows, _share_at_or_below([r.lifetime_sales for r in rows]), _share_at_or_below([r.lifetime_profit for r in rows]))
    for row, by_sales, by_profit in places:
        points = 55 * (row.churn_risk_score or 0) / 100 + 30 * by_sales + 15 * by_profit
        assert abs(float(row.retention_priority_score) - points) < 0.005001
    steps = {score: i for i, score in enumerate(sorted({r.retention_priority_score for r in rows}, reverse=True), 1)}
    assert all(r.retention_priority_rank == steps[r.retention_priority_score] for r in rows)
    got = pd.DataFrame([r.asDict() for r in rows])
    ranks = got["retention_priority_rank"].tolist()
    assert ranks == sorted(ranks)
    groups = got.groupby("priority_group")["retention_priority_rank"].nunique().to_dict()
    assert groups.get("Top 25", 0) <= 25 and groups.get("Next 50", 0) <= 50
