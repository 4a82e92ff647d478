"""Learned churn propensity and a revenue forecast, trained with Spark ML.

Both models learn from history up to a cut-off and are judged on what
happened after it:

* churn propensity: features as of C = D - 90 days (D the analysis date),
  label 1 when the customer places no order in (C, D]; a logistic regression
  over standardised features.
* lifetime value: features as of D - 365 days, target the sales of the
  following 365 days; a linear regression, then applied to the features as
  of D to forecast the next twelve months.

Features are the same customer aggregates the rule-based score uses, so
training reads the order lines through the one-shuffle customer plan. Both
trainers are deterministic (L-BFGS / normal equations) for a given input, and
the fitted pipelines are saved so the same model can score later data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.operators.customers import customer_features
from lapsewise.operators.risk import scored
from lapsewise.sources.order_lines import analysis_date_value, keyed_lines, valid_lines
from lapsewise.sources.storage import checkpointed

FEATURES = (
    "days_since_last_order", "customer_lifespan_days", "total_orders", "active_order_days", "line_count",
    "lifetime_sales", "avg_order_value", "avg_days_between_orders", "expected_reorder_days",
    "inactivity_ratio", "orders_last_90_days", "orders_previous_90_days", "sales_last_90_days",
    "sales_previous_90_days", "orders_last_12_months", "sales_last_12_months", "churn_risk_score",
)


def feature_table(lines: DataFrame, as_of: _dt.date, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """One row per customer with a line on or before ``as_of``: numeric features as doubles (nulls as 0)."""
    s = scored(customer_features(lines, as_of=as_of, rules=rules), rules)
    recency = F.log1p(F.col("days_since_last_order").cast("double")).alias("log_days_since_last_order")
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    return s.select("customer_id", *cols, recency)


def _assembled(label: str, estimator) -> Pipeline:
    inputs = list(FEATURES) + ["log_days_since_last_order"]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        estimator.setFeaturesCol("features").setLabelCol(label),
    ])


def churn_training_set(lines: DataFrame, horizon_days: int = 90, rules: ChurnRules = DEFAULT_RULES):
    d = analysis_date_value(lines) or _dt.date.max
    cutoff = d - _dt.timedelta(days=horizon_days)
    features = feature_table(lines, cutoff, rules)
    after = keyed_lines(lines, ("customer_id", "order_date")).where(
        (F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(d))
    ).select("customer_id").distinct().withColumn("bought", F.lit(1))
    labelled = features.join(after, "customer_id", "left").withColumn(
        "label", F.when(F.col("bought").isNull(), 1).otherwise(0).cast("int")
    ).drop("bought")
    return checkpointed(labelled), cutoff


def churn_propensity(lines: DataFrame, model_path: str | None = None, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Probability that each customer places no order in the 90 days after the cut-off, with the label.

    Without customers before the cut-off there are no rows.
    """
    labelled, _ = churn_training_set(lines, rules=rules)
    if labelled.isEmpty():
        return labelled.select("customer_id", F.lit(None).cast("double").alias("churn_probability"), "label")
    model = _assembled("label_d", LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)).fit(
        labelled.withColumn("label_d", F.col("label").cast("double"))
    )
    if model_path:
        model.write().overwrite().save(model_path)
    scored_rows = model.transform(labelled)
    return scored_rows.select(
        "customer_id",
        vector_to_array("probability")[1].cast("double").alias("churn_probability"),
        "label",
    )


def lifetime_value_forecast(lines: DataFrame, horizon_days: int = 365, model_path: str | None = None,
                            rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Forecast of each current customer's sales over the next ``horizon_days``.

    Trained on features as of D - horizon against the sales that followed;
    applied to features as of D. Returns customer_id, lifetime_sales (to date)
    and forecast_sales (never negative; null if no customer is old enough to learn from).
    """
    d = analysis_date_value(lines) or _dt.date.max
    cutoff = d - _dt.timedelta(days=horizon_days)
    train_features = feature_table(lines, cutoff, rules)
    followed = lines.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(d)))
    later = valid_lines(followed, ("line_id", "customer_id", "order_id", "order_date", "sales"))
    target = later.groupBy("customer_id").agg(F.sum("sales").cast("double").alias("future_sales"))
    train = checkpointed(train_features.join(target, "customer_id", "left").fillna(0.0, subset=["future_sales"]))
    if train.isEmpty():
        return feature_table(lines, d, rules).select("customer_id", "lifetime_sales", F.lit(None).cast("double").alias("forecast_sales"))
    model = _assembled("future_sales", LinearRegression(maxIter=50, regParam=0.1, solver="normal")).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    now = feature_table(lines, d, rules)
    out = model.transform(now)
    return out.select(
        "customer_id",
        F.col("lifetime_sales").alias("lifetime_sales"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_sales"),
    )
