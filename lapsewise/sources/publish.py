"""Publishing results: named SQL views and headed CSV report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


def register_views(spark: SparkSession, relations: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """Registers each relation as a temporary view (replacing earlier ones); returns view names and row counts."""
    rows = []
    for name, df in relations.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        rows.append((view, spark.table(view).count()))
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles become plain two-place decimals so large money values never print with an exponent."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.col(f.name).cast(DecimalType(38, 2)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_csv(df: DataFrame, path: str) -> int:
    """Writes a headed CSV folder (no index column), replacing earlier output; returns the number of rows written."""
    written = Observation()
    csv_ready(df).observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**_CSV).csv(path)
    return written.get["rows"]
