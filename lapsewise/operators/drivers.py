"""Which traits of customers and of their first purchase go with churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.numeric import exact_ratio
from lapsewise.sources.order_lines import keyed_lines

TRAITS = ("category", "region", "segment", "ship_mode")


def first_day_traits(lines: DataFrame) -> DataFrame:
    """customer_id and ``traits``, (name, value) of everything on the customer's first order day, by name.

    Values are gathered by customer and day before the first day is picked, so a day's lines need not meet in one task.
    """
    keyed = keyed_lines(lines, ("customer_id", "order_id", "order_date", "discount", *TRAITS))
    days = keyed.groupBy("customer_id", "order_date").agg(
        *(F.collect_set(c).alias(c) for c in TRAITS), F.coalesce(F.max(F.col("discount") > 0), F.lit(False)).alias("cut"))
    first = days.groupBy("customer_id").agg(F.min_by(F.struct("cut", *TRAITS), "order_date").alias("day"))
    named = lambda name: F.transform(F.col("day")[name], lambda value: F.struct(F.lit(name).alias("name"), value.alias("value")))
    discounted = F.array(F.struct(F.lit("discounted").alias("name"), F.when(F.col("day.cut"), "yes").otherwise("no").alias("value")))
    return first.select("customer_id", F.concat(discounted, *map(named, TRAITS)).alias("traits"))


def churn_drivers(lines: DataFrame, risk: DataFrame) -> DataFrame:
    """Per trait value, and per pair of values of two traits: customers, churned ones, and how many more than on average.

    ``risk`` has customer_id and churn_flag. ``excess_churned`` is the number of churned customers beyond what
    the overall churn rate would give; a pair names the alphabetically first trait first.
    """
    known = first_day_traits(lines).join(risk.select("customer_id", "churn_flag"), "customer_id")
    nobody = F.lit(None).cast("struct<name: string, value: string>")
    one = known.select("churn_flag", "traits", F.explode("traits").alias("a"))
    later = F.filter("traits", lambda b: b["name"] > F.col("a.name"))
    both = one.select("churn_flag", "a", F.explode(F.concat(F.array(nobody), later)).alias("b"))
    counts = both.groupBy(F.col("a.name").alias("trait_1"), F.col("a.value").alias("value_1"), F.col("b.name").alias("trait_2"), F.col("b.value").alias("value_2")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_flag") == 1).alias("churned_customers"))
    # Every customer has exactly one value of "discounted"; the table of traits is small.
    everyone = (F.col("trait_1") == "discounted") & F.col("trait_2").isNull()
    total = lambda c: F.sum(F.when(everyone, F.col(c))).over(Window.partitionBy())
    return counts.withColumns({"all_customers": total("customers"), "all_churned": total("churned_customers")}).select(
        "trait_1", "value_1", "trait_2", "value_2", "customers", "churned_customers",
        exact_ratio("churned_customers", "customers", multiplier=100).alias("churn_rate_pct"),
        exact_ratio("churned_customers * all_customers - customers * all_churned", "all_customers").alias("excess_churned"))
