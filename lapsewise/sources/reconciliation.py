"""Comparing store exports with the order lines that were loaded from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Columns whose letter case carries no meaning.
ANY_CASE = ("customer_id",)


def _meaning(column: Column, name: str, is_text: bool) -> Column:
    """What two values must share to count as equal."""
    if not is_text:
        return column
    text = F.nullif(F.trim(column), F.lit(""))
    return F.upper(text) if name in ANY_CASE else text


def differences(exported: DataFrame, loaded: DataFrame, key: str = "line_id", source: str = "source_file") -> DataFrame:
    """One row for each value of ``exported`` that ``loaded`` lacks or has otherwise.

    Columns: ``key``, column_name, ``source``, exported_value and loaded_value as text. A row of
    which ``loaded`` has no ``key`` gives a single row that names the key. Texts are equal but for
    blanks around them, and blank is null; null equals only null. Rows that only ``loaded`` has
    aren't reported, and its repeated rows count once. All columns are compared in one join.
    """
    types = {f.name: f.dataType for f in exported.schema.fields}
    shared = [c for c in exported.columns if c in loaded.columns and c not in (key, source)]
    there = loaded.select(key, *shared).dropDuplicates([key]).select(F.col(key).alias("_key"), F.struct(*shared).alias("_loaded"))
    both = exported.join(there, F.col(key) == F.col("_key"), "left")
    compared = [(c, F.col(c), F.col("_loaded")[c].cast(types[c]), isinstance(types[c], StringType)) for c in shared]
    unlike = [
        F.when(~_meaning(own, c, text).eqNullSafe(_meaning(other, c, text)),
               F.struct(F.lit(c).alias("column_name"), own.cast("string").alias("exported_value"), F.col("_loaded")[c].cast("string").alias("loaded_value")))
        for c, own, other, text in compared]
    missing = F.array(F.struct(F.lit(key).alias("column_name"), F.col(key).cast("string").alias("exported_value"), F.lit(None).cast("string").alias("loaded_value")))
    found = F.when(F.col("_key").isNull(), missing).otherwise(F.filter(F.array(*unlike), lambda d: d.isNotNull()))
    return both.select(key, source, F.explode(found).alias("d")).select(key, "d.column_name", source, "d.exported_value", "d.loaded_value")
