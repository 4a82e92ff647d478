"""The whole way from store exports to the retention dashboard, published as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.plans.exports import churn_reports
from lapsewise.sources import changes as change_feed
from lapsewise.sources.publish import export_csv
from lapsewise.sources.raw_exports import clean_lines_from, rejects_from, with_validation
from lapsewise.sources.storage import latest_release, mark_released, numbered

PRIORITY_COLUMNS = (
    "customer_id", "segment", "region", "last_order_date", "days_since_last_order", "total_orders", "lifetime_sales",
    "lifetime_profit", "behavior_trend", "churn_risk_score", "churn_risk_band", "churn_flag", "recommended_retention_action",
    "retention_priority_score", "retention_priority_rank", "priority_group",
)


def _like_exports(changes: DataFrame) -> DataFrame:
    """Change events with customer ids written as the cleaned exports write them."""
    return changes.withColumn("customer_id", F.upper(F.nullif(F.trim("customer_id"), F.lit(""))))


def dashboard_refresh(raw: DataFrame, changes: DataFrame, path: str, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Cleans exports, applies the change feed, scores and ranks customers; returns the ranked customers.

    A new release under ``path`` holds the tables ``quarantine``, ``current_order_lines`` and ``priority_list`` and
    the seven reports as CSV folders in ``reports``. It counts once its marker is written, after everything else, so a
    refresh that stops half-way leaves the release before it in force. Reports and tables come from the same
    stored lines. Older releases stay until their owner removes them.
    """
    spark = raw.sparkSession
    number = max(numbered(spark, path), default=0) + 1
    folder = f"{path}/{number}"
    validated = with_validation(raw)
    rejects_from(raw, validated).write.parquet(f"{folder}/quarantine")
    clean = clean_lines_from(raw, validated).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    current = change_feed.apply_changes(clean, _like_exports(changes))
    current.write.parquet(f"{folder}/current_order_lines")
    reports = churn_reports(spark.read.parquet(f"{folder}/current_order_lines"), rules)
    reports["customer_detail"].select(*PRIORITY_COLUMNS).write.parquet(f"{folder}/priority_list")
    for name, report in reports.items():
        export_csv(report, f"{folder}/reports/{name}")
    mark_released(spark, path, number)
    return read_dashboard(spark, path)


def read_dashboard(spark, path: str) -> DataFrame:
    """The ranked customers of the latest complete refresh, first priorities first."""
    ranked = spark.read.parquet(f"{path}/{latest_release(spark, path)}/priority_list")
    return ranked.orderBy("retention_priority_rank", F.desc_nulls_last("lifetime_sales"), "customer_id")
