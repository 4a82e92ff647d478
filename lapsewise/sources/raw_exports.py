"""Parsing store CSV exports into typed order lines, with a quarantine for rejects.

Every field arrives as text. Parsing is pure Column expressions (regular
expressions, decimal casts, calendar checks), so it runs inside generated
code. Lines re-exported in several files or read twice collapse to one row
per line_id, keeping the row with the greatest (file_name, line_no); that
choice is an ordinary ``max`` aggregate over a struct, with a partial phase.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from lapsewise.sources.order_lines import read_table

# Text columns of a store export row, as declared for file and stream reads.
RAW_TEXT_FIELDS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
)
RAW_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in RAW_TEXT_FIELDS]
)

CLEAN_COLUMNS = (
    "line_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "region", "state", "city", "postal_code", "product_id", "category", "sub_category",
    "product_name", "quantity", "discount", "sales", "profit", "source_file",
)

# Reject reasons in the order the checks are applied.
REJECT_REASONS = (
    "bad_row_id", "missing_order_id", "missing_customer_id", "bad_order_date",
    "bad_sales", "bad_profit", "bad_quantity", "bad_discount",
)

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_WIDE = DecimalType(38, 18)


def field(name: str) -> Column:
    """Trimmed field; empty text is missing (null)."""
    t = F.trim(F.col(name))
    return F.when(t != "", t)


def _calendar_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d when it exists on the calendar, else null."""
    month_ok = m.between(1, 12)
    first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
    last_day = F.dayofmonth(F.last_day(first))
    return F.when(month_ok & d.between(1, 31) & (d <= last_day), F.date_add(first, d - 1))


def parse_money(text: Column) -> Column:
    """Decimal text after removing '$' and ','; null when absent or unparsable."""
    cleaned = F.regexp_replace(text, r"[$,]", "")
    return F.when(cleaned.rlike(_DECIMAL), cleaned.try_cast(_WIDE))


def parse_discount(text: Column) -> Column:
    """A fraction, or a number followed by '%' divided by 100."""
    pct = F.regexp_extract(text, r"^(.*)%$", 1)
    return (
        F.when(text.endswith("%") & pct.rlike(_DECIMAL), pct.try_cast(_WIDE) / F.lit(100))
        .when(text.rlike(_DECIMAL), text.try_cast(_WIDE))
    )


def parse_quantity(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def _date_parts(text: Column):
    """(year, month, day) as ints from M/D/YYYY or YYYY-MM-DD text; nulls otherwise."""
    us, iso = text.rlike(_US_DATE), text.rlike(_ISO_DATE)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")

    y = F.when(us, part(_US_DATE, 3)).when(iso, part(_ISO_DATE, 1))
    m = F.when(us, part(_US_DATE, 1)).when(iso, part(_ISO_DATE, 2))
    d = F.when(us, part(_US_DATE, 2)).when(iso, part(_ISO_DATE, 3))
    return y, m, d


def with_validation(raw: DataFrame) -> DataFrame:
    """Adds parsed typed columns and ``reason``, the first failed check (null when accepted).

    Three projections: trimmed fields (``_t_<field>``), then parsed values,
    then the reason. Each field is trimmed and each date split once, which
    keeps the generated code small.
    """
    trimmed = raw.select("*", *[field(c).alias(f"_t_{c}") for c in RAW_TEXT_FIELDS])

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    oy, om, od = _date_parts(t("order_date"))
    sy, sm, sd = _date_parts(t("ship_date"))
    parts = trimmed.select(
        "*",
        F.when(t("row_id").rlike(_INTEGER), t("row_id").try_cast("bigint")).alias("_line_id"),
        oy.alias("_oy"), om.alias("_om"), od.alias("_od"),
        sy.alias("_sy"), sm.alias("_sm"), sd.alias("_sd"),
        parse_money(t("sales")).alias("_sales"),
        parse_money(t("profit")).alias("_profit"),
        parse_quantity(t("quantity")).alias("_quantity"),
        parse_discount(t("discount")).alias("_discount"),
    )
    parsed = parts.select(
        "*",
        _calendar_date(F.col("_oy"), F.col("_om"), F.col("_od")).alias("_order_date"),
        _calendar_date(F.col("_sy"), F.col("_sm"), F.col("_sd")).alias("_ship_date"),
    )

    def bad(text: str, value: str) -> Column:
        return t(text).isNotNull() & F.col(value).isNull()

    reason = (
        F.when(F.col("_line_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(t("order_id").isNull(), F.lit(REJECT_REASONS[1]))
        .when(t("customer_id").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("_order_date").isNull(), F.lit(REJECT_REASONS[3]))
        .when(bad("sales", "_sales"), F.lit(REJECT_REASONS[4]))
        .when(bad("profit", "_profit"), F.lit(REJECT_REASONS[5]))
        .when(bad("quantity", "_quantity"), F.lit(REJECT_REASONS[6]))
        .when(bad("discount", "_discount"), F.lit(REJECT_REASONS[7]))
    )
    return parsed.withColumn("reason", reason)


def typed_line_columns() -> list[Column]:
    """Typed order-line columns of validated rows (line_id first, then the clean-table columns)."""
    return [
        F.col("_line_id").alias("line_id"),
        F.col("_t_order_id").alias("order_id"),
        F.col("_order_date").alias("order_date"),
        F.col("_ship_date").alias("ship_date"),
        F.col("_t_ship_mode").alias("ship_mode"),
        F.upper(F.col("_t_customer_id")).alias("customer_id"),
        F.col("_t_customer_name").alias("customer_name"),
        F.col("_t_segment").alias("segment"),
        F.col("_t_country").alias("country"),
        F.col("_t_region").alias("region"),
        F.col("_t_state").alias("state"),
        F.col("_t_city").alias("city"),
        F.col("_t_postal_code").alias("postal_code"),
        F.col("_t_product_id").alias("product_id"),
        F.col("_t_category").alias("category"),
        F.col("_t_sub_category").alias("sub_category"),
        F.col("_t_product_name").alias("product_name"),
        F.col("_quantity").alias("quantity"),
        F.round(F.col("_discount"), 2).try_cast(DecimalType(4, 2)).alias("discount"),
        F.round(F.col("_sales"), 4).try_cast(DecimalType(18, 4)).alias("sales"),
        F.round(F.col("_profit"), 4).try_cast(DecimalType(18, 4)).alias("profit"),
        F.col("file_name").alias("source_file"),
    ]


def clean_lines_from(raw: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """Accepted rows, typed, one per line_id: the row with the greatest (file_name, line_no) wins."""
    checked = validated if validated is not None else with_validation(raw)
    accepted = checked.where(F.col("reason").isNull())
    typed = accepted.select(F.col("file_name").alias("_file"), F.col("line_no").alias("_line_no"), *typed_line_columns())
    payload = [c for c in CLEAN_COLUMNS if c != "line_id"]
    best = typed.groupBy("line_id").agg(F.max(F.struct("_file", "_line_no", *payload)).alias("kept"))
    return best.select("line_id", *[F.col("kept").getField(c).alias(c) for c in payload])


def rejects_from(raw: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """One row per rejected (file_name, line_no) with the stored row_id and the first failed check."""
    checked = (validated if validated is not None else with_validation(raw)).where(F.col("reason").isNotNull())
    return checked.groupBy("file_name", "line_no").agg(
        F.first("row_id").alias("row_id"), F.first("reason").alias("reason")
    )


def load_audit_from(raw: DataFrame) -> DataFrame:
    """Per export file: rows read, distinct lines, accepted, rejected, repeated and superseded."""
    checked = with_validation(raw)
    per_line = checked.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("reason").alias("reason"),
        F.first("_line_id").alias("line_id"),
    )
    kept_line = (
        checked.where(F.col("reason").isNull())
        .groupBy(F.col("_line_id").alias("line_id"))
        .agg(F.max(F.struct("file_name", "line_no")).alias("kept_row"))
    )
    accepted = per_line.where(F.col("reason").isNull()).join(kept_line, "line_id", "left")
    superseded = (F.col("kept_row.file_name") != F.col("file_name")) | (F.col("kept_row.line_no") != F.col("line_no"))
    accepted_counts = accepted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(superseded, 1)).alias("superseded"),
    )
    totals = per_line.groupBy("file_name").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    out = totals.join(accepted_counts, "file_name", "left")
    return out.select(
        "file_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("rows") - F.col("distinct_lines")).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("superseded"), F.lit(0)).cast("bigint").alias("superseded"),
    )


def write_clean_load(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes the clean order-line table and the quarantine table, replacing earlier versions.

    Rows are parsed and validated once; both tables come from that one pass
    (kept with persist, so a lost executor recomputes only its partitions).
    """
    validated = with_validation(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_lines_from(raw, validated).write.mode("overwrite").parquet(clean_path)
        rejects_from(raw, validated).write.mode("overwrite").parquet(quarantine_path)
    finally:
        validated.unpersist()


def orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders_raw")
