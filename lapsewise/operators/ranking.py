"""Global percentile ranks and the retention priority list.

Global ranks must not run as an unpartitioned window, which moves every
customer into one task. Instead:

* Percentiles: count customers per distinct value, split the value range into
  buckets at approximate quantiles, take running counts inside each bucket,
  and add each bucket's offset from a table with one row per bucket. The split
  points only balance the work; the ranks are exact.
* Priority rank: the rounded priority score takes at most 10,551 distinct
  values (0.00 to 105.50 in steps of 0.01), so the distinct scores are ranked
  on their own and broadcast back.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.config import ChurnRules, DEFAULT_RULES
from lapsewise.functions import rules as R
from lapsewise.functions.numeric import rint2
from lapsewise.sources.storage import checkpointed

# The rounded priority score is a multiple of 0.01 between 0 and 0.55*110 + 30 + 15.
MAX_DISTINCT_PRIORITY_SCORES = 10_551


def _bucket_count(spark, requested: int | None) -> int:
    if requested:
        return max(1, int(requested))
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))


def split_points(values: DataFrame, columns, buckets: int | None = None) -> dict:
    """Approximate quantile cut points of each column, from one aggregate pass (bounded by ``buckets``)."""
    nb = _bucket_count(values.sparkSession, buckets)
    probs = [i / nb for i in range(1, nb)]
    if not probs:
        return {c: [] for c in columns}
    accuracy = max(10_000, 4 * nb)
    row = values.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]).first()
    return {c: sorted({v for v in (row[c] or []) if v is not None and not math.isnan(v)}) for c in columns}


def value_ranks(values: DataFrame, column: str, buckets: int | None = None, cuts=None) -> DataFrame:
    """For each distinct non-null value of ``column``: how many values lie below it, its ties, and n.

    Returns (value, ties, below, n) with ``value`` of the column's type.
    """
    if cuts is None:
        cuts = split_points(values, [column], buckets)[column]
    counts = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("ties"))
    )
    as_double = counts.select(F.col("value").cast("double").alias("v"), "value", "ties")
    if cuts:
        splits = [-math.inf] + list(cuts) + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="bucket").transform(as_double)
    else:
        bucketed = as_double.withColumn("bucket", F.lit(0.0))
    # One row per bucket: bounded by the number of cut points.
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("ties").alias("bucket_total"))
    running = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_bucket.select(
        "bucket",
        (F.sum("bucket_total").over(running) - F.col("bucket_total")).alias("offset"),
        F.sum("bucket_total").over(Window.partitionBy()).alias("n"),
    )
    within = Window.partitionBy("bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("below_in_bucket", F.coalesce(F.sum("ties").over(within), F.lit(0)))
    ranked = ranked.join(F.broadcast(offsets), "bucket")
    return ranked.select(
        "value", "ties", (F.col("offset") + F.col("below_in_bucket")).alias("below"), "n"
    )


def percentile_of(values: DataFrame, column: str, out: str, buckets: int | None = None, cuts=None) -> DataFrame:
    """Adds ``out``: (values below + (ties + 1) / 2) / n, null for a null value."""
    ranks = value_ranks(values, column, buckets, cuts)
    pct = (F.col("below") + (F.col("ties") + F.lit(1)) / F.lit(2.0)) / F.col("n")
    table = ranks.select(F.col("value").alias(f"_{out}_value"), pct.cast("double").alias(out))
    return values.join(table, values[column] == table[f"_{out}_value"], "left").drop(f"_{out}_value")


def value_percentiles_from(customers: DataFrame, buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Tie-averaged percentiles of lifetime sales and profit over all customers.

    The customer table is read several times (quantile sampling, counts, the
    final join), so it is checkpointed first unless the caller already did.
    """
    base = customers.select("customer_id", "lifetime_sales", "lifetime_profit")
    if materialize:
        base = checkpointed(base)
    cuts = split_points(base, ["lifetime_sales", "lifetime_profit"], buckets)
    with_sales = percentile_of(base, "lifetime_sales", "sales_percentile", buckets, cuts["lifetime_sales"])
    with_both = percentile_of(with_sales, "lifetime_profit", "profit_percentile", buckets, cuts["lifetime_profit"])
    return with_both.select("customer_id", "sales_percentile", "profit_percentile")


def priority_from_detail(detail: DataFrame, rules: ChurnRules = DEFAULT_RULES, buckets: int | None = None) -> DataFrame:
    """Customer detail plus priority score, dense rank and tier, ordered for outreach."""
    detail = checkpointed(detail)
    pct = value_percentiles_from(detail, buckets, materialize=False)
    joined = detail.join(pct, "customer_id", "left")
    score = (
        F.coalesce(F.col("churn_risk_score").cast("double"), F.lit(0.0)) * F.lit(rules.priority_risk_weight)
        + F.coalesce(F.col("sales_percentile"), F.lit(0.0)) * F.lit(rules.priority_sales_weight)
        + F.coalesce(F.col("profit_percentile"), F.lit(0.0)) * F.lit(rules.priority_profit_weight)
    )
    scored = joined.withColumn("retention_priority_score", rint2(score)).drop("sales_percentile", "profit_percentile")
    # Bounded by MAX_DISTINCT_PRIORITY_SCORES rows, so ranking them in one task and broadcasting is safe.
    distinct_scores = scored.select("retention_priority_score").distinct()
    ranks = distinct_scores.withColumn(
        "retention_priority_rank",
        F.dense_rank().over(Window.orderBy(F.col("retention_priority_score").desc())).cast("int"),
    )
    ranked = scored.join(F.broadcast(ranks), "retention_priority_score")
    cols = list(detail.columns) + ["retention_priority_score", "retention_priority_rank"]
    return (
        ranked.select(*cols)
        .withColumn("priority_group", R.priority_group(rules=rules))
        .orderBy(
            F.col("retention_priority_rank").asc(), F.col("lifetime_sales").desc_nulls_last(), F.col("customer_id").asc()
        )
    )
