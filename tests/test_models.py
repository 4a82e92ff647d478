"""The propensity model separates churners on customers it did not train on; the forecast is sane."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lapsewise import jobs
from lapsewise.plans import models
from lapsewise.sources import order_lines as ol
from tests.conftest import data_dir


def test_propensity_auc_on_whole_output(spark):
    out = jobs.churn_propensity(spark, data_dir("sf0.01"))
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(
        out.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.75


def test_propensity_held_out_auc(spark):
    lines = ol.order_lines(spark, data_dir("sf0.01"))
    labelled, _ = models.churn_training_set(lines)
    labelled = labelled.withColumn("label_d", F.col("label").cast("double"))
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(4)) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    from pyspark.ml.classification import LogisticRegression

    model = models._assembled("label_d", LogisticRegression(maxIter=100, regParam=0.01)).fit(train)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label_d").evaluate(model.transform(test))
    assert auc >= 0.75


def test_forecast_rows_and_signs(spark):
    d = data_dir("odd")
    out = jobs.lifetime_value_forecast(spark, d)
    assert out.count() == jobs.customer_lifetime(spark, d).count()
    assert out.where(F.col("forecast_sales") < 0).count() == 0


def test_no_lines_and_a_short_history(spark):
    lines = ol.order_lines(spark, data_dir("sf0.001"))
    for job in (models.churn_propensity, models.lifetime_value_forecast):
        assert job(lines.limit(0)).collect() == []
    recent = lines.where("order_date >= '2024-12-01'")
    assert {r["forecast_sales"] for r in models.lifetime_value_forecast(recent).collect()} == {None}
