"""The dashboard export: seven churn reports from one consistent snapshot of the input.

The valid lines are read once and rolled up to order pieces, which are
checkpointed; the analysis date, the customer table and the customer-month
history all derive from that one snapshot (the latter two checkpointed in
turn), so all seven reports reflect the same read of the order lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.operators import cohorts, ranking, reports
from lapsewise.operators.customers import features_from_pieces, order_pieces
from lapsewise.operators.risk import DETAIL_COLUMNS, RISK_COLUMNS, scored
from lapsewise.sources.order_lines import valid_lines
from lapsewise.sources.publish import export_csv
from lapsewise.sources.storage import checkpointed

REPORT_NAMES = (
    "customer_detail", "segment_summary", "monthly_kpis", "monthly_retention", "retention_matrix",
    "action_summary", "kpi_summary",
)

VIEW_NAMES = (
    "customer_base", "period_activity", "behavior_trend", "risk_indicators", "kpi_summary",
    "cohort_retention", "customer_detail", "segment_summary", "monthly_kpis",
)


def churn_relations(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The nine derived relations, sharing one checkpointed customer table and one month table."""
    from lapsewise.operators.customers import CUSTOMER_BASE_COLUMNS, PERIOD_COLUMNS, TREND_COLUMNS, PROFILE_FIELDS

    # One read of the input: every relation below derives from these pieces.
    pieces = checkpointed(order_pieces(valid_lines(lines)))
    d = F.lit(pieces.agg(F.max("order_date")).first()[0]).cast("date")
    features = features_from_pieces(pieces, d, rules)
    newest = F.col("newest.newest")
    wide = scored(features, rules).withColumns({c: newest.getField(c) for c in PROFILE_FIELDS})
    keep = sorted(set(CUSTOMER_BASE_COLUMNS) | set(TREND_COLUMNS) | set(RISK_COLUMNS) | set(DETAIL_COLUMNS))
    customers = checkpointed(wide.select(*keep))
    history = checkpointed(cohorts.month_history(cohorts.customer_months(lines, pieces=pieces)))
    risk = customers.select(*RISK_COLUMNS)
    return {
        "customer_base": customers.select(*CUSTOMER_BASE_COLUMNS),
        "period_activity": customers.select(*PERIOD_COLUMNS),
        "behavior_trend": customers.select(*TREND_COLUMNS),
        "risk_indicators": risk,
        "kpi_summary": reports.kpi_summary(risk, rules),
        "cohort_retention": cohorts.retention_from_activity(cohorts.cohort_activity_from_history(history)),
        "customer_detail": customers.select(*DETAIL_COLUMNS),
        "segment_summary": reports.segment_summary(risk),
        "monthly_kpis": cohorts.monthly_kpis_from_history(history, rules),
    }


def churn_reports(lines: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    rel = churn_relations(lines, rules)
    priority = checkpointed(ranking.priority_from_detail(rel["customer_detail"], rules))
    return {
        "customer_detail": priority,
        "segment_summary": rel["segment_summary"],
        "monthly_kpis": rel["monthly_kpis"],
        "monthly_retention": rel["cohort_retention"],
        "retention_matrix": cohorts.retention_matrix(rel["cohort_retention"]),
        "action_summary": reports.action_summary(priority),
        "kpi_summary": rel["kpi_summary"],
    }


def export_reports(lines: DataFrame, out_dir: str, rules: ChurnRules = DEFAULT_RULES, show: bool = True) -> DataFrame:
    """Writes the seven reports as headed CSV folders under ``out_dir``; returns report names and row counts."""
    spark = lines.sparkSession
    built = churn_reports(lines, rules)
    rows = []
    for name in REPORT_NAMES:
        rows.append((name, export_csv(built[name], os.path.join(out_dir, name))))
    if show:
        built["kpi_summary"].show(truncate=False)
        reports.top_priorities(built["customer_detail"], 10).show(truncate=False)
    return spark.createDataFrame(rows, "report_name string, row_count bigint")
