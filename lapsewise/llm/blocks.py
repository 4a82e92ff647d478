"""Groups dealt to tasks of bounded size for comparing their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_COLUMNS = ("task", "low_block", "high_block")


def in_blocks(df: DataFrame, group: str, member: str, rows: int) -> DataFrame:
    """Deal the groups of ``df`` to tasks that hold at most about ``2 * rows`` rows each.

    Small groups share a task. A group of more than ``rows`` members is cut
    into blocks by a hash of ``member``, and each pair of blocks, also a block
    with itself, makes a task; so any two members of a group meet exactly once
    if the task compares rows of unlike ``block`` only where ``low_block`` and
    ``high_block`` differ. Adds ``block`` and TASK_COLUMNS.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("group_rows"))
    total = df.count()
    large = sizes.where(F.col("group_rows") > rows)
    blocks = F.ceil(F.coalesce("group_rows", F.lit(1)) / rows).cast("int")
    tasks = max(1, -(-total // rows))
    return (
        df.join(large, group, "left")
        .withColumn("block", F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("task", F.when(F.col("group_rows").isNull(), F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(-1 - F.abs(F.xxhash64(group) % (1 << 60))))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("other", "group_rows")
    )
