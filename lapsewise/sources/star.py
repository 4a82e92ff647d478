"""Stand-in order lines built from a TPC-H style star schema.

Maps lineitem / orders / part / customer / nation / region to the ten-column
order-line shape (order_id, customer_id, customer_name, order_date, sales,
profit, segment, region, state, city). The fact-to-fact and fact-to-dimension
joins are left to Catalyst and adaptive execution, which broadcast a side only
when its measured size is under the broadcast threshold; nation and region are
broadcast explicitly after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapsewise.sources.order_lines import read_table

# Dimension tables broadcast only when they hold at most this many rows.
SMALL_DIMENSION_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only after checking it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def star_order_lines_from(lineitem, orders, part, customer, nation, region) -> DataFrame:
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice", "l_discount")
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    p = part.select("p_partkey", "p_retailprice")
    c = customer.select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")
    n = bounded_broadcast(nation.select("n_nationkey", "n_name", "n_regionkey"))
    r = bounded_broadcast(region.select("r_regionkey", "r_name"))
    joined = (
        li.join(o, li.l_orderkey == o.o_orderkey)
        .join(p, li.l_partkey == p.p_partkey)
        .join(c, o.o_custkey == c.c_custkey)
        .join(n, c.c_nationkey == n.n_nationkey)
        .join(r, n.n_regionkey == r.r_regionkey)
    )
    price = F.col("l_extendedprice").cast(DecimalType(12, 2))
    discount = F.col("l_discount").cast(DecimalType(3, 2))
    sales = (price * (F.lit(1) - discount)).cast(DecimalType(18, 4))
    cost = F.col("l_quantity").cast("int") * F.col("p_retailprice").cast(DecimalType(8, 2))
    return joined.select(
        F.col("o_orderkey").cast("bigint").alias("order_id"),
        F.col("o_custkey").cast("bigint").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.to_date("o_orderdate").alias("order_date"),
        sales.alias("sales"),
        (sales - cost).cast(DecimalType(18, 4)).alias("profit"),
        F.col("c_mktsegment").alias("segment"),
        F.col("r_name").alias("region"),
        F.col("n_name").alias("state"),
        F.concat(F.col("n_name"), F.lit("-"), (F.col("o_orderkey") % 10).cast("string")).alias("city"),
    )


def star_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = {name: read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part", "customer", "nation", "region")}
    return star_order_lines_from(t["lineitem"], t["orders"], t["part"], t["customer"], t["nation"], t["region"])
