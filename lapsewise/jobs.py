"""Ready-to-run jobs: each takes a SparkSession and a folder of tables and returns a DataFrame.

The folder holds one Parquet table per name (``order_lines.parquet``,
``orders_raw.parquet``, ``order_line_changes.parquet`` and, for the stand-in
lines, the star-schema tables). Every job reads whole tables and leaves the
plan lazy; nothing is collected unless the job's purpose is to write output.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import approximate, cohorts, customers, drivers, ranking, reports, revenue, risk
from lapsewise.plans import exports, history, models, outcomes, refresh
from lapsewise.sources import changes, line_versions, publish, raw_exports, reconciliation, star, storage
from lapsewise.sources import order_lines as ol
from lapsewise.streaming import incremental


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ol.order_lines(spark, data_dir)


def _kept_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps its tables for a folder: the same place in every session, another for every folder."""
    address = data_dir if ":/" in data_dir else os.path.abspath(data_dir)
    return storage.job_table_path(spark, f"{name}-{hashlib.sha1(address.encode()).hexdigest()[:12]}")


def _instant(when: _dt.datetime) -> _dt.datetime:
    """Naive values are read as UTC."""
    return when if when.tzinfo else when.replace(tzinfo=_dt.timezone.utc)


# -- customer metrics --------------------------------------------------------

def analysis_date(spark, data_dir):
    return customers.analysis_date(_lines(spark, data_dir))


def order_sequence(spark, data_dir):
    return customers.order_sequence(_lines(spark, data_dir))


def order_gaps(spark, data_dir):
    return customers.order_gaps(_lines(spark, data_dir))


def order_totals(spark, data_dir):
    return customers.order_totals(_lines(spark, data_dir))


def customer_lifetime(spark, data_dir):
    return customers.customer_lifetime(_lines(spark, data_dir))


def customer_base(spark, data_dir):
    return customers.customer_base(_lines(spark, data_dir))


def period_activity(spark, data_dir):
    return customers.period_activity(_lines(spark, data_dir))


def behavior_trend(spark, data_dir):
    return customers.behavior_trend(_lines(spark, data_dir))


def latest_profile(spark, data_dir):
    return customers.latest_profile(_lines(spark, data_dir))


def value_percentiles(spark, data_dir):
    return ranking.value_percentiles_from(customers.customer_lifetime(_lines(spark, data_dir)))


# -- risk --------------------------------------------------------------------

def risk_indicators(spark, data_dir):
    return risk.risk_indicators(_lines(spark, data_dir))


def churn_score_breakdown(spark, data_dir):
    return risk.churn_score_breakdown(_lines(spark, data_dir))


def customer_detail(spark, data_dir):
    return risk.customer_detail(_lines(spark, data_dir))


def priority_list(spark, data_dir):
    return ranking.priority_from_detail(risk.customer_detail(_lines(spark, data_dir)))


def kpi_summary(spark, data_dir):
    return reports.kpi_summary(risk_indicators(spark, data_dir))


def segment_summary(spark, data_dir):
    return reports.segment_summary(risk_indicators(spark, data_dir))


def segments_by_risk(spark, data_dir):
    return reports.segments_by_risk(segment_summary(spark, data_dir))


def action_summary(spark, data_dir):
    return reports.action_summary(customer_detail(spark, data_dir))


def top_at_risk(spark, data_dir, n: int = 20):
    return reports.top_at_risk(risk_indicators(spark, data_dir), n)


def top_priorities(spark, data_dir, n: int = 10):
    return reports.top_priorities(priority_list(spark, data_dir), n)


def priority_group_summary(spark, data_dir):
    return reports.priority_group_summary(priority_list(spark, data_dir))


def risk_band_exposure(spark, data_dir):
    return reports.risk_band_exposure(customer_detail(spark, data_dir))


def inactivity_breakdown(spark, data_dir):
    return reports.inactivity_breakdown(customer_detail(spark, data_dir))


def critical_customers(spark, data_dir):
    return reports.critical_customers(customer_detail(spark, data_dir))


def top_revenue_at_risk(spark, data_dir, n: int = 10):
    return reports.top_revenue_at_risk(customer_detail(spark, data_dir), n)


def churned_customers(spark, data_dir):
    return reports.churned_customers(risk_indicators(spark, data_dir))


def declining_customers(spark, data_dir):
    return reports.declining_customers(risk_indicators(spark, data_dir))


def risk_by_region(spark, data_dir):
    return reports.risk_by_region(customer_detail(spark, data_dir))


def frequency_mix(spark, data_dir):
    return reports.frequency_mix(customer_base(spark, data_dir))


# -- months and cohorts ------------------------------------------------------

def customer_months(spark, data_dir):
    return cohorts.customer_months(_lines(spark, data_dir))


def customer_month_history(spark, data_dir):
    return cohorts.customer_month_history(_lines(spark, data_dir))


def monthly_kpis(spark, data_dir):
    return cohorts.monthly_kpis(_lines(spark, data_dir))


def reactivation_events(spark, data_dir):
    return cohorts.reactivation_events(_lines(spark, data_dir))


def retention_trend(spark, data_dir):
    return reports.retention_trend(monthly_kpis(spark, data_dir))


def first_purchase(spark, data_dir):
    return cohorts.first_purchase(_lines(spark, data_dir))


def monthly_activity(spark, data_dir):
    return cohorts.monthly_activity(_lines(spark, data_dir))


def cohort_sizes(spark, data_dir):
    return cohorts.cohort_sizes(_lines(spark, data_dir))


def cohort_activity(spark, data_dir):
    return cohorts.cohort_activity(_lines(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(_lines(spark, data_dir))


def retention_matrix(spark, data_dir):
    return cohorts.retention_matrix(cohort_retention(spark, data_dir))


# -- stand-in lines from the star schema -------------------------------------

def star_order_lines(spark, data_dir):
    return star.star_order_lines(spark, data_dir)


def star_kpi_summary(spark, data_dir):
    size = ol.read_table(spark, data_dir, "lineitem").count()
    return reports.kpi_summary(history.current_risk(star.star_order_lines(spark, data_dir), size=size))


# -- loading, audits and the change feed -------------------------------------

def clean_order_lines(spark, data_dir):
    """Parses the export rows, writes the clean table and the quarantine, and reads the clean table back."""
    raw = raw_exports.orders_raw(spark, data_dir)
    clean_path = _kept_path(spark, "clean_order_lines", data_dir)
    quarantine_path = _kept_path(spark, "order_line_quarantine", data_dir)
    raw_exports.write_clean_load(raw, clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*raw_exports.CLEAN_COLUMNS)


def raw_line_rejects(spark, data_dir):
    return raw_exports.rejects_from(raw_exports.orders_raw(spark, data_dir))


def raw_load_audit(spark, data_dir):
    return raw_exports.load_audit_from(raw_exports.orders_raw(spark, data_dir))


def order_line_violations(spark, data_dir):
    return ol.line_violations(_lines(spark, data_dir))


def repeated_lines(spark, data_dir):
    return ol.repeated_line_ids(_lines(spark, data_dir))


def _current_lines(spark, data_dir):
    return changes.apply_changes(_lines(spark, data_dir), changes.order_line_changes(spark, data_dir))


def _most_current_lines(spark, data_dir) -> int:
    """Each change adds one line at most."""
    return _lines(spark, data_dir).count() + changes.order_line_changes(spark, data_dir).count()


def apply_order_line_changes(spark, data_dir):
    """Maintains the folder's current-lines table: each run adds newly loaded lines and new changes."""
    path = _kept_path(spark, "current_order_lines", data_dir)
    changes.write_current_lines(_lines(spark, data_dir), path)
    changes.merge_changes(spark, path, changes.order_line_changes(spark, data_dir))
    return changes.read_current_lines(spark, path)


def current_kpi_summary(spark, data_dir):
    return reports.kpi_summary(history.current_risk(_current_lines(spark, data_dir), size=_most_current_lines(spark, data_dir)))


def restatement_impact(spark, data_dir):
    return history.restatement_impact(_lines(spark, data_dir), _current_lines(spark, data_dir), current_size=_most_current_lines(spark, data_dir))


def monthly_kpis_as_loaded(spark, data_dir, loaded_before: _dt.datetime = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)):
    """Monthly KPIs over the lines loaded before ``loaded_before`` (an instant; naive values are read as UTC)."""
    lines = _lines(spark, data_dir)
    return cohorts.monthly_kpis(lines.where(F.col("loaded_at") < F.lit(_instant(loaded_before))))


def order_line_history(spark, data_dir):
    return line_versions.order_line_history(_lines(spark, data_dir), changes.order_line_changes(spark, data_dir))


def order_line_snapshot(spark, data_dir, snapshot_before: _dt.datetime = _dt.datetime(2024, 7, 1)):
    """State of every line before an instant, kept as a table that later snapshots build upon."""
    path = _kept_path(spark, "order_line_snapshots", data_dir)
    return changes.write_snapshot(_lines(spark, data_dir), changes.order_line_changes(spark, data_dir), _instant(snapshot_before), path)


def restated_sales_bridge(spark, data_dir, first_report_at: _dt.datetime = _dt.datetime(2024, 7, 1),
                          second_report_at: _dt.datetime = _dt.datetime(2025, 1, 1)):
    return line_versions.restated_sales_bridge(order_line_history(spark, data_dir), _instant(first_report_at), _instant(second_report_at))


def export_reconciliation(spark, data_dir):
    """Exported lines that were never loaded, and values that were loaded otherwise."""
    clean = raw_exports.clean_lines_from(raw_exports.orders_raw(spark, data_dir))
    return reconciliation.differences(clean, _lines(spark, data_dir))


def dashboard_refresh(spark, data_dir):
    raw, feed = raw_exports.orders_raw(spark, data_dir), changes.order_line_changes(spark, data_dir)
    return refresh.dashboard_refresh(raw, feed, _kept_path(spark, "dashboard", data_dir))


# -- sales movements and what happened after a score ---------------------------

def revenue_retention_bridge(spark, data_dir):
    return revenue.revenue_retention_bridge(_lines(spark, data_dir))


def repurchase_curve(spark, data_dir):
    return revenue.repurchase_curve(_lines(spark, data_dir))


def churn_drivers(spark, data_dir):
    return drivers.churn_drivers(_lines(spark, data_dir), risk_indicators(spark, data_dir))


def risk_score_backtest(spark, data_dir):
    return outcomes.risk_score_backtest(_lines(spark, data_dir))


# -- risk through time -------------------------------------------------------

def as_of_kpi_summary(spark, data_dir, as_of: _dt.date = _dt.date(2024, 6, 30)):
    return history.as_of_kpi_summary(_lines(spark, data_dir), as_of)


def band_migration(spark, data_dir, from_date: _dt.date = _dt.date(2024, 6, 30), to_date: _dt.date = _dt.date(2024, 12, 31)):
    return history.band_migration(_lines(spark, data_dir), from_date, to_date)


def risk_snapshot_history(spark, data_dir):
    return history.risk_snapshot_history(_lines(spark, data_dir))


def churn_rate_history(spark, data_dir):
    return history.churn_rate_history(history.risk_snapshots(_lines(spark, data_dir)))


# -- publishing and approximate dashboards -----------------------------------

def register_churn_views(spark, data_dir, prefix: str = ""):
    rel = exports.churn_relations(_lines(spark, data_dir))
    return publish.register_views(spark, {name: rel[name] for name in exports.VIEW_NAMES}, prefix)


def churn_report_export(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or _kept_path(spark, "churn_reports", data_dir)
    return exports.export_reports(_lines(spark, data_dir), out_dir)


def approx_monthly_active_customers(spark, data_dir):
    return approximate.approx_monthly_active_customers(_lines(spark, data_dir))


def approx_value_percentiles(spark, data_dir):
    return approximate.approx_value_percentiles(customers.customer_lifetime(_lines(spark, data_dir)))


# -- streaming -----------------------------------------------------------------

def stream_customer_lifetime(spark, data_dir):
    source = os.path.join(data_dir, "order_lines.parquet")
    return incremental.stream_customer_lifetime(spark, source, _kept_path(spark, "stream_customer_lifetime", data_dir))


def stream_monthly_totals(spark, data_dir):
    source = os.path.join(data_dir, "order_lines.parquet")
    return incremental.stream_monthly_totals(spark, source, _kept_path(spark, "stream_monthly_totals", data_dir))


def stream_clean_order_lines(spark, data_dir):
    source = os.path.join(data_dir, "orders_raw.parquet")
    clean, _ = incremental.stream_clean_order_lines(spark, source, _kept_path(spark, "stream_clean_order_lines", data_dir))
    return clean


def stream_apply_changes(spark, data_dir):
    source = os.path.join(data_dir, "order_line_changes.parquet")
    workdir = _kept_path(spark, "stream_apply_changes", data_dir)
    return incremental.stream_apply_changes(spark, _lines(spark, data_dir), source, workdir)


# -- learned models ------------------------------------------------------------

def churn_propensity(spark, data_dir):
    return models.churn_propensity(_lines(spark, data_dir), _kept_path(spark, "churn_propensity_model", data_dir))


def lifetime_value_forecast(spark, data_dir):
    return models.lifetime_value_forecast(_lines(spark, data_dir), model_path=_kept_path(spark, "lifetime_value_model", data_dir))


def stream_risk_alerts(spark, data_dir):
    source = os.path.join(data_dir, "order_lines.parquet")
    return incremental.stream_risk_alerts(spark, source, _kept_path(spark, "stream_risk_alerts", data_dir))
