"""Reading the order-line table and deriving the valid lines every metric uses.

Valid lines are the distinct rows with a customer, an order and an order date.
Copies of a row always share their line_id (the load repeats whole rows), so
one row per line_id is the distinct set. The de-duplication shuffles on
(customer_id, order_id): copies of a line share both, the key is fine-grained
enough that one very large account is spread over many tasks, and the order
roll-up that follows runs in the same stage without another exchange. That
stage holds several hash tables of its lines at a time, so the number of its
tasks follows the number of lines and the memory of a task stays the same.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_LINE_COLUMNS = (
    "line_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "region", "state", "city", "postal_code", "product_id", "category",
    "sub_category", "product_name", "quantity", "discount", "sales", "profit", "loaded_at",
)

# Columns the churn metrics read; everything else is pruned at the scan.
ANALYTIC_COLUMNS = (
    "line_id", "order_id", "customer_id", "customer_name", "order_date", "sales", "profit",
    "segment", "region", "state", "city",
)

# Lines that one task de-duplicates and rolls up; its hash tables then take about 0.5 GB.
LINES_PER_TASK = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a whole named table stored as ``<data_dir>/<name>.<fmt>`` (or a catalog table when data_dir is None)."""
    if data_dir is None:
        return spark.read.table(name)
    reader = spark.read.options(**options)
    return reader.format(fmt).load(os.path.join(data_dir, f"{name}.{fmt}"))


def read_relation(spark: SparkSession, source: str, fmt: str = "table", **options) -> DataFrame:
    """Scan a relation by catalog name, or a path in the given format (parquet, csv, json, orc, jdbc)."""
    if fmt == "table":
        return spark.read.table(source)
    reader = spark.read.format(fmt).options(**options)
    return reader.load() if fmt == "jdbc" else reader.load(source)


# The input shape the churn metrics need, with the types they expect.
INPUT_TYPES = {
    "order_id": None, "customer_id": None, "customer_name": "string", "order_date": "date",
    "sales": "decimal(18,4)", "profit": "decimal(18,4)", "segment": "string", "region": "string",
    "state": "string", "city": "string",
}


def as_order_lines(table: DataFrame, columns: dict[str, str], line_id: str | None = None) -> DataFrame:
    """Presents any transaction table as order lines: ``columns`` maps each input column name to a source column.

    Ids pass through with their own type (string or integer); the other
    columns are cast to the input types. ``line_id`` names a unique row id when
    the table has one, so repeated loads of a row are counted once.
    """
    missing = [c for c in INPUT_TYPES if c not in columns]
    if missing:
        raise ValueError(f"no source column given for {missing}")
    cols = []
    if line_id is not None:
        cols.append(F.col(line_id).alias("line_id"))
    for name, kind in INPUT_TYPES.items():
        src = F.col(columns[name])
        cols.append((src if kind is None else src.cast(kind)).alias(name))
    return table.select(*cols)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def has_keys() -> Column:
    return F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("order_date").isNotNull()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """All columns, one row per line_id (copies share their line_id)."""
    return lines.dropDuplicates(["line_id"])


def keyed_lines(lines: DataFrame, columns=ANALYTIC_COLUMNS) -> DataFrame:
    """Lines with a customer, an order and an order date, pruned to ``columns`` (copies not removed)."""
    return lines.where(has_keys()).select(*[c for c in columns if c in lines.columns])


def valid_lines(lines: DataFrame, columns=ANALYTIC_COLUMNS, size: int | None = None) -> DataFrame:
    """Distinct keyed lines, hash-partitioned by (customer_id, order_id) into parts of about LINES_PER_TASK.

    With ``line_id`` among the columns, one row per line_id survives; without it
    (stand-in lines) every row counts, as in a plain fact table. The lines are counted first, which is
    cheap for a stored table; for lines that are the result of joins, give their greatest number as ``size``.
    """
    parts = -(-(lines.count() if size is None else size) // LINES_PER_TASK)
    keyed = keyed_lines(lines, columns).repartition(max(1, parts), "customer_id", "order_id")
    if "line_id" in keyed.columns:
        keyed = keyed.dropDuplicates(["customer_id", "order_id", "line_id"])
    return keyed


def analysis_date_value(lines: DataFrame):
    """Latest order date among keyed lines (None when there are none).

    A single scalar: the scan reads only the key and date columns, and the
    value then enters every later expression as a literal, so date arithmetic
    stays constant-folded and filters on derived labels stay small.
    """
    return lines.where(has_keys()).agg(F.max("order_date")).first()[0]


def analysis_date_of(lines: DataFrame) -> Column:
    return F.lit(analysis_date_value(lines)).cast("date")


def line_violations(lines: DataFrame) -> DataFrame:
    """Distinct rows lacking a customer, order or date (one row per missing column), and
    customers recorded under more than one exact name."""
    keys = ("customer_id", "order_id", "order_date")
    rows = lines.where(~has_keys()).select("line_id", *keys).dropDuplicates(["line_id"])
    kinds = F.filter(F.array(*(F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in keys)), lambda kind: kind.isNotNull())
    missing = rows.select(F.explode(kinds).alias("kind"), F.col("line_id").cast("string").alias("subject"), F.lit(None).cast("bigint").alias("detail"))
    names = (
        lines.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
        .select("customer_id", "customer_name").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") > 1)
        .select(F.lit("multiple_names").alias("kind"), F.col("customer_id").alias("subject"), F.col("names").cast("bigint").alias("detail"))
    )
    return missing.unionByName(names)


def repeated_line_ids(lines: DataFrame) -> DataFrame:
    """Line ids stored more than once, with copy counts, whether the copies are identical, and load times."""
    repeated = lines.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("copies") > 1)
    # Only the rows of repeated ids are compared in all columns.
    unlike = lines.join(repeated.select("line_id"), "line_id", "left_semi").distinct().groupBy("line_id").agg(F.count(F.lit(1)).alias("variants"))
    return repeated.join(unlike, "line_id").select(
        F.col("line_id").cast("bigint").alias("line_id"), "copies", (F.col("variants") == 1).alias("identical"), "first_loaded_at", "last_loaded_at")
