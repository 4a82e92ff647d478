"""Structured Streaming versions of the load, the change feed and the customer metrics.

Every job reads a file stream with a declared schema, keeps its progress in
the query's checkpoint folder, and gives the same final tables as one batch
run over the whole input, however the input is split and wherever it stops.

* Customer lifetime and monthly totals are one streaming aggregate each, in update
  mode. Every distinct count has its own ``dropDuplicates`` on the counted
  pair (customer and order, customer and day, month and customer, ...), so
  Spark's checkpointed state store decides exactly once what is new; no batch
  re-reads history. New lines and new pairs run through the same query, so all figures of a row
  come from the same input.
* Export ingestion keeps the winning row per line_id in an update-mode
  aggregate, and writes each rejected row once through a de-duplicated stream.
* A batch adds the current rows of the keys it changed to a table, and reading takes each key's newest
  row. Nothing in force is overwritten, so a stop at any moment loses nothing, and a batch that is written
  again changes nothing. Once several batches have come together they are folded into a snapshot.
* Risk alerts union three de-duplicated branches (new lines, new orders, new
  days), so lifetime figures are sums of per-batch partials; touched
  customers are re-scored from those partials plus the last six months of
  lines, never from their whole history.
* The change feed is merged into the current-lines table, keeping
  the (changed_at, change_id) that produced each row, so late and repeated
  events never replace newer ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapsewise.functions import rules as R
from lapsewise.functions.numeric import round_money
from lapsewise.sources import changes as change_feed
from lapsewise.sources import raw_exports
from lapsewise.sources.order_lines import has_keys
from lapsewise.sources.storage import checkpointed, release, stored_parts

DEFAULT_BUCKETS = 32
MOST_BATCHES = 8


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path``; a single-file table is watched through its folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler) -> None:
    """Processes everything available now in one or more batches, then stops; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _overwrite_partitions(df: DataFrame, path: str, partition_cols) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols).parquet(path)
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _store_batch(batch: DataFrame, batch_id: int, store: str, bucket_col: str, buckets: int) -> list[int]:
    """Writes the batch's rows under (bucket, batch_id); returns the buckets it touched."""
    rows = batch.withColumn("bucket", _bucket(bucket_col, buckets)).withColumn("batch_id", F.lit(batch_id))
    rows = checkpointed(rows)
    touched = [r[0] for r in rows.select("bucket").distinct().collect()]
    if touched:
        _overwrite_partitions(rows, store, ["bucket", "batch_id"])
    return touched


def _upsert_buckets(spark: SparkSession, fresh: DataFrame, table: str, key: str, touched: list[int], buckets: int) -> None:
    """Replaces the rows of ``fresh``'s keys in the touched buckets of ``table``, keeping the others."""
    fresh = fresh.withColumn("bucket", _bucket(key, buckets))
    if _exists(spark, table):
        kept = spark.read.parquet(table).where(F.col("bucket").isin(touched)).join(fresh.select(key), key, "left_anti")
        merged = kept.unionByName(fresh)
    else:
        merged = fresh
    _overwrite_partitions(checkpointed(merged), table, ["bucket"])


# -- order lines ---------------------------------------------------------------

def _newest_rows(spark: SparkSession, table: str, keys: list[str], schema: StructType) -> DataFrame:
    """Each key's row from the latest batch that has one, with that batch's number."""
    snapshot, batches, _ = stored_parts(spark, table)
    stored = StructType([*schema.fields, StructField("batch_id", LongType())])
    paths = [*([snapshot] if snapshot else []), *batches]
    rows = spark.read.schema(stored).parquet(*paths) if paths else spark.createDataFrame([], stored)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def _run_keyed(spark: SparkSession, stream: DataFrame, keys: list[str], table: str, checkpoint: str) -> DataFrame:
    """Runs a stream of changed rows into a table until it has caught up; returns the newest row of each key."""
    schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, batches, number = stored_parts(spark, table)
        if len(batches) >= MOST_BATCHES:
            release(spark, f"{table}/snapshots", number - 1, {"rows": _newest_rows(spark, table, keys, schema)})
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{table}/batches/{number}")

    query = (
        stream.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _newest_rows(spark, table, keys, schema).drop("batch_id")


def _news(lines: DataFrame, columns: list[str], pairs: dict[str, list[str]]) -> DataFrame:
    """New lines, with ``kind`` line, and the first arrival of each distinct combination in ``pairs``, named by its kind."""
    def told(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in columns), F.lit(kind).alias("kind"))

    found = told(lines.dropDuplicates(["line_id"]), "line")
    for kind, pair in pairs.items():
        found = found.unionByName(told(lines.select(*pair).dropDuplicates(pair), kind))
    return found


def stream_customer_lifetime(spark: SparkSession, source: str, workdir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keeps customer lifetime metrics current as order lines arrive; returns the customer table.

    One streaming aggregate, exact and restart-safe through its checkpointed state: sums over lines
    de-duplicated by line_id, and counts of the distinct orders and order days of each customer.
    """
    from lapsewise.operators.customers import lifetime_from_features

    lines = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch).where(has_keys())
    columns = ["customer_id", "customer_name", "order_date", "sales", "profit"]
    news = _news(lines, columns, {"order": ["customer_id", "order_id"], "day": ["customer_id", "order_date"]})
    kind = F.col("kind")
    customers = news.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(kind == "line").alias("line_count"),
        F.sum("sales").alias("sales_sum"),
        F.count("sales").alias("sales_lines"),
        F.sum("profit").alias("profit_sum"),
        F.count_if(kind == "order").alias("total_orders"),
        F.count_if(kind == "day").alias("active_order_days"),
    )
    return lifetime_from_features(_run_keyed(spark, customers, ["customer_id"], f"{workdir}/customers", f"{workdir}/checkpoint"))


def stream_monthly_totals(spark: SparkSession, source: str, workdir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running monthly totals over streamed order lines; a late line updates its own month.

    Exact sums over lines de-duplicated by line_id, and distinct customers and
    orders per month, all kept in the state of one stream.
    """
    lines = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch).where(has_keys())
    lines = lines.withColumn("order_month", R.month_start("order_date"))
    pairs = {"customer": ["order_month", "customer_id"], "order": ["order_month", "order_id"]}
    months = _news(lines, ["order_month", "sales", "profit"], pairs).groupBy("order_month").agg(
        F.count_if(F.col("kind") == "customer").alias("active_customers"),
        F.count_if(F.col("kind") == "order").alias("total_orders"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
    )
    stored = _run_keyed(spark, months, ["order_month"], f"{workdir}/months", f"{workdir}/checkpoint")
    return stored.select(
        "order_month", "active_customers", "total_orders",
        round_money(F.col("sales")).alias("total_sales"), round_money(F.col("profit")).alias("total_profit"))


# -- export rows -----------------------------------------------------------------

def stream_clean_order_lines(spark: SparkSession, source: str, workdir: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingests export rows into the clean table and the quarantine; returns (clean, quarantine).

    Two streaming queries over the same files. Accepted rows feed an
    update-mode aggregate keeping, per line_id, the row with the greatest
    (file_name, line_no). Rejected rows pass a ``dropDuplicates`` on (file_name, line_no).
    """
    payload = [c for c in raw_exports.CLEAN_COLUMNS if c != "line_id"]

    def rows():
        return raw_exports.with_validation(file_stream(spark, source, raw_exports.RAW_SCHEMA, files_per_batch))

    accepted = rows().where(F.col("reason").isNull()).select(
        F.col("file_name").alias("_file"), F.col("line_no").alias("_line_no"), *raw_exports.typed_line_columns()
    )
    kept = accepted.groupBy("line_id").agg(F.max(F.struct("_file", "_line_no", *payload)).alias("kept"))
    clean = kept.select("line_id", *[F.col("kept").getField(c).alias(c) for c in payload])
    place = ["file_name", "line_no"]
    rejects = rows().where(F.col("reason").isNotNull()).select(*place, "row_id", "reason").dropDuplicates(place)
    return (_run_keyed(spark, clean, ["line_id"], f"{workdir}/clean", f"{workdir}/checkpoint/clean"),
            _run_keyed(spark, rejects, place, f"{workdir}/quarantine", f"{workdir}/checkpoint/quarantine"))


# -- change feed -------------------------------------------------------------------

def stream_apply_changes(spark: SparkSession, lines: DataFrame, source: str, workdir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Applies the change feed as a stream to the current-lines table; returns the live lines.

    The merge keeps the (changed_at, change_id) that produced each row, so a
    late or repeated event never overwrites a newer one, and replaying a batch
    changes nothing.
    """
    table = os.path.join(workdir, "current")
    change_feed.write_current_lines(lines, table)
    schema = spark.read.parquet(source).schema
    feed = file_stream(spark, source, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        change_feed.merge_changes(spark, table, batch)

    run_until_caught_up(feed, os.path.join(workdir, "checkpoint"), handle)
    return change_feed.read_current_lines(spark, table)


# -- risk alerts -------------------------------------------------------------------

ALERT_COLUMNS = (
    "batch_id", "customer_id", "analysis_date", "previous_band", "churn_risk_band", "churn_risk_score",
    "days_since_last_order", "lifetime_sales", "recommended_retention_action",
)


def stream_risk_alerts(spark: SparkSession, source: str, workdir: str, files_per_batch: int | None = None,
                       buckets: int = DEFAULT_BUCKETS, rules=None) -> DataFrame:
    """Alerts for customers whose streamed lines put them into the high or critical band.

    One query unions three de-duplicated branches of the stream: new lines (by
    line_id), new orders (by customer and order) and new order days (by
    customer and day), so every lifetime figure is a sum of per-batch
    partials. Each batch stores its partials and its lines, then re-scores the
    customers it touched as of the latest order date seen: lifetime figures
    from their partials (one row per batch they appeared in), period figures
    from stored lines of the last six months only. An alert is written when
    the new band is high or critical and the band last recorded for the
    customer was not (or the customer is new); the recorded bands are updated.
    """
    from lapsewise.config import DEFAULT_RULES
    from lapsewise.operators.risk import RISK_COLUMNS, scored

    rules = rules or DEFAULT_RULES
    schema = spark.read.parquet(source).schema
    partials_path, recent_path = os.path.join(workdir, "partials"), os.path.join(workdir, "recent")
    marks_path, bands, alerts = os.path.join(workdir, "marks"), os.path.join(workdir, "bands"), os.path.join(workdir, "alerts")
    keyed = file_stream(spark, source, schema, files_per_batch).where(has_keys())
    cols = ["customer_id", "order_id", "order_date", "sales", "profit", "customer_name"]

    def branch(df: DataFrame, kind: str) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols], F.lit(kind).alias("kind"))

    events = (
        branch(keyed.dropDuplicates(["line_id"]).select(*cols), "line")
        .unionByName(branch(keyed.select("customer_id", "order_id").dropDuplicates(["customer_id", "order_id"]), "order"))
        .unionByName(branch(keyed.select("customer_id", "order_date").dropDuplicates(["customer_id", "order_date"]), "day"))
    )
    schema_cast = {"order_date": "date", "sales": "decimal(18,4)", "profit": "decimal(18,4)",
                   "customer_name": "string", "order_id": "string"}
    events = events.select("customer_id", "kind", *[F.col(c).cast(t).alias(c) for c, t in schema_cast.items()])

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = checkpointed(batch)
        line = F.col("kind") == "line"
        partial = ev.groupBy("customer_id").agg(
            F.min(F.when(line, F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(line, F.col("order_date"))).alias("last_order_date"),
            F.count(F.when(line, 1)).alias("line_count"),
            F.sum(F.when(line, F.col("sales"))).alias("sales_sum"),
            F.count(F.when(line, F.col("sales"))).alias("sales_lines"),
            F.sum(F.when(line, F.col("profit"))).alias("profit_sum"),
            F.min(F.when(line, F.col("customer_name"))).alias("customer_name"),
            F.count(F.when(F.col("kind") == "order", 1)).alias("new_orders"),
            F.count(F.when(F.col("kind") == "day", 1)).alias("new_days"),
        )
        touched = _store_batch(partial, batch_id, partials_path, "customer_id", buckets)
        if not touched:
            return
        lines = ev.where(line).select("customer_id", "order_id", "order_date", "sales", "profit").withColumn(
            "order_month", R.month_start("order_date")).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(lines, recent_path, ["order_month", "batch_id"])
        mark = lines.agg(F.max("order_date").alias("latest")).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(mark, marks_path, ["batch_id"])
        as_of = spark.read.parquet(marks_path).agg(F.max("latest")).first()[0]
        d = F.lit(as_of).cast("date")
        customers = partial.select("customer_id")
        lifetime = (
            spark.read.parquet(partials_path).where(F.col("bucket").isin(touched)).join(customers, "customer_id", "left_semi")
            .groupBy("customer_id").agg(
                F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
                F.sum("line_count").alias("line_count"), F.sum("sales_sum").alias("sales_sum"),
                F.sum("sales_lines").alias("sales_lines"), F.sum("profit_sum").alias("profit_sum"),
                F.min("customer_name").alias("customer_name"), F.sum("new_orders").alias("total_orders"),
                F.sum("new_days").alias("active_order_days"),
            )
        )
        start = _dt_floor_month(as_of, rules.previous_period_days)
        recent = spark.read.parquet(recent_path).where(F.col("order_month") >= F.lit(start)).join(customers, "customer_id", "left_semi")
        age = F.datediff(d, F.col("order_date"))
        in_last = age <= rules.last_period_days
        in_prev = (age > rules.last_period_days) & (age <= rules.previous_period_days)
        per_order = recent.groupBy("customer_id", "order_id").agg(
            F.max(F.when(in_last, 1).otherwise(0)).alias("in_last"), F.max(F.when(in_prev, 1).otherwise(0)).alias("in_prev"),
            F.sum(F.when(in_last, F.col("sales"))).alias("sales_last"), F.sum(F.when(in_prev, F.col("sales"))).alias("sales_prev"),
            F.sum(F.when(in_last, F.col("profit"))).alias("profit_last"), F.sum(F.when(in_prev, F.col("profit"))).alias("profit_prev"),
        )
        periods = per_order.groupBy("customer_id").agg(
            F.sum("in_last").cast("bigint").alias("orders_last_90_days"),
            F.sum("in_prev").cast("bigint").alias("orders_previous_90_days"),
            F.sum("sales_last").alias("sales_last_sum"), F.sum("sales_prev").alias("sales_prev_sum"),
            F.sum("profit_last").alias("profit_last_sum"), F.sum("profit_prev").alias("profit_prev_sum"),
        )
        features = lifetime.join(periods, "customer_id", "left").fillna(
            0, subset=["orders_last_90_days", "orders_previous_90_days"]
        ).withColumns({
            "analysis_date": d,
            "orders_last_12_months": F.lit(None).cast("bigint"),
            "sales_year_sum": F.lit(None).cast("decimal(28,4)"),
        })
        risk = checkpointed(scored(features, rules).select(*RISK_COLUMNS))
        if _exists(spark, bands):
            before = spark.read.parquet(bands).where(F.col("bucket").isin(touched)).select(
                "customer_id", F.col("churn_risk_band").alias("previous_band")
            )
        else:
            before = spark.createDataFrame([], "customer_id string, previous_band string")
        high = list(rules.high_risk_bands)
        fresh = risk.join(before, "customer_id", "left").where(
            F.col("churn_risk_band").isin(*high) & (F.col("previous_band").isNull() | ~F.col("previous_band").isin(*high))
        ).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(fresh.select(*ALERT_COLUMNS), alerts, ["batch_id"])
        _upsert_buckets(spark, risk.select("customer_id", "churn_risk_band"), bands, "customer_id", touched, buckets)

    run_until_caught_up(events, os.path.join(workdir, "checkpoint"), handle)
    if not _exists(spark, alerts):
        return spark.createDataFrame([], "batch_id int, customer_id string")
    return spark.read.parquet(alerts).select(*ALERT_COLUMNS)


def _dt_floor_month(day, days_back: int):
    """First day of the month holding ``day - days_back`` (the oldest month a period can reach)."""
    import datetime as _dt

    start = day - _dt.timedelta(days=days_back)
    return start.replace(day=1)
