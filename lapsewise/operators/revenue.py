"""Sales of calendar quarters explained by what customers did, and how soon customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions import rules as R
from lapsewise.functions.numeric import exact_ratio
from lapsewise.sources.order_lines import analysis_date_of, keyed_lines, valid_lines

AMOUNTS = ("opening_sales", "new_sales", "reactivated_sales", "expansion_sales", "contraction_sales", "lost_sales", "closing_sales")


def revenue_retention_bridge(lines: DataFrame) -> DataFrame:
    """Per quarter: sales of the quarter before and of this one, and the movements between them.

    A customer's sales count as new in the first quarter, as reactivated after a quarter without a
    line, else by their increase or decrease; sales of customers who stay away are lost. So each
    customer quarter speaks for itself and for the next one, where it is opening sales. Windows run over a
    customer's quarters, whose number is bounded by the calendar.
    """
    quarter = F.trunc("order_date", "quarter")
    sales = valid_lines(lines, ("line_id", "customer_id", "order_id", "order_date", "sales"))
    sales = sales.groupBy("customer_id", quarter.alias("quarter_start")).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    own = Window.partitionBy("customer_id").orderBy("quarter_start")
    sales = sales.withColumns({"before": F.lag("quarter_start").over(own), "earlier": F.lag("sales").over(own), "after": F.lead("quarter_start").over(own)})
    following, stayed = F.add_months("quarter_start", 3), F.col("before") == F.add_months("quarter_start", -3)
    change = F.col("sales") - F.col("earlier")

    def movements(start, **amounts):
        return F.struct(start.alias("quarter_start"), *(amounts.get(c, F.lit(None)).cast("decimal(28,4)").alias(c) for c in AMOUNTS))

    here = movements(
        F.col("quarter_start"), closing_sales=F.col("sales"), new_sales=F.when(F.col("before").isNull(), F.col("sales")),
        reactivated_sales=F.when(~stayed, F.col("sales")), expansion_sales=F.when(stayed & (change > 0), change),
        contraction_sales=F.when(stayed & (change < 0), -change))
    there = movements(following, opening_sales=F.col("sales"), lost_sales=F.when(~F.col("after").eqNullSafe(following), F.col("sales")))
    moved = sales.select(F.explode(F.array(here, there)).alias("m")).select("m.*")
    totals = moved.groupBy("quarter_start").agg(*(F.sum(c).alias(c) for c in AMOUNTS), F.count("closing_sales").alias("customers"))

    # At most one row for each quarter of history from here on.
    span = totals.where("customers > 0").agg(F.min("quarter_start").alias("a"), F.max("quarter_start").alias("b")).where("a is not null")
    quarters = span.select(F.explode(F.expr("sequence(a, b, interval 3 months)")).alias("quarter_start"))
    filled = quarters.join(totals, "quarter_start", "left").select("quarter_start", *(F.coalesce(c, F.lit(0)).cast("decimal(28,4)").alias(c) for c in AMOUNTS))
    kept = "opening_sales + expansion_sales - contraction_sales - lost_sales"
    return filled.withColumn("net_retention_pct", exact_ratio(kept, "opening_sales", multiplier=100))


def repurchase_curve(lines: DataFrame) -> DataFrame:
    """Per frequency label and number of days: how likely a customer has bought again that long after a purchase.

    Every purchase day starts a wait, which the customer's next one ends; the last waits are still open and count as
    waiting for as long as they have lasted. The chance of staying away is the product of the daily chances.
    """
    days = keyed_lines(lines, ("customer_id", "order_id", "order_date"))
    orders = days.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("order_date"))
    new = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("new_orders"))
    own = Window.partitionBy("customer_id").orderBy("order_date")
    waits = days.select("customer_id", "order_date").distinct().join(new, ["customer_id", "order_date"], "left").select(
        R.frequency_segment(F.sum(F.coalesce("new_orders", F.lit(0))).over(own)).alias("customer_segment"),
        "order_date", F.lead("order_date").over(own).alias("next_date"))
    waits = waits.select(
        "customer_segment", F.datediff(F.coalesce("next_date", analysis_date_of(lines)), "order_date").alias("wait_days"), F.col("next_date").isNotNull().alias("ended"))
    counts = waits.groupBy("customer_segment", "wait_days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))

    # One row for each label and number of days: bounded by the length of the history.
    by_label = Window.partitionBy("customer_segment").orderBy("wait_days")
    counts = counts.withColumn("waiting", F.sum("waits").over(by_label.rowsBetween(0, Window.unboundedFollowing))).where("returned > 0")
    stays = F.collect_list(1 - F.col("returned") / F.col("waiting")).over(by_label)
    away = F.aggregate(stays, F.lit(1.0), lambda product, stay: product * stay)
    return counts.select("customer_segment", "wait_days", "waiting", "returned", (1 - away).alias("return_probability"))
