"""Reliable materialisation of intermediate tables.

Jobs that read one intermediate several times (percentile ranks, report
exports, month-end backfills) cut the lineage with a reliable checkpoint in
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). A lost
executor then costs a re-read of the checkpoint, not a recomputation of the
whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's configured shared checkpoint folder; fail loudly when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for reliable checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared checkpoint folder and return a frame reading it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_table_path(spark: SparkSession, name: str) -> str:
    """A table location that later sessions find again: beside the checkpoints, not in a session's own folder."""
    ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    return root.rstrip("/") + "/lapsewise-tables/" + name


def _at(spark: SparkSession, path: str):
    """(file system, path) in the form that the session's storage layer takes."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def finished(spark: SparkSession, path: str) -> bool:
    """True if a write to ``path`` has ended well, which Spark marks with an empty file."""
    system, marker = _at(spark, f"{path}/_SUCCESS")
    return system.exists(marker)


def numbered(spark: SparkSession, path: str) -> list[int]:
    """The numbers that name folders in ``path``, ascending."""
    system, folder = _at(spark, path)
    names = [entry.getPath().getName() for entry in system.listStatus(folder)] if system.exists(folder) else []
    return sorted(int(name) for name in names if name.isdigit())


def release(spark: SparkSession, path: str, number: int, tables: dict[str, DataFrame]) -> None:
    """Writes ``tables`` into the folder ``number`` of ``path`` and then makes them visible, all at once.

    Readers follow ``latest_release``, which sees only releases with the marker that is written last. A write that
    was cut off leaves the release before it in force and may be repeated.
    """
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{number}/{name}")
    mark_released(spark, path, number)


def mark_released(spark: SparkSession, path: str, number: int) -> None:
    system, marker = _at(spark, f"{path}/{number}/_RELEASED")
    system.create(marker, True).close()


def latest_release(spark: SparkSession, path: str) -> int | None:
    """The greatest number of a complete release."""
    for number in reversed(numbered(spark, path)):
        system, marker = _at(spark, f"{path}/{number}/_RELEASED")
        if system.exists(marker):
            return number
    return None


def stored_parts(spark: SparkSession, path: str) -> tuple[str | None, list[str], int]:
    """(snapshot, batches written since, next free number) of a table that grows by batches.

    Batches are numbered folders; a snapshot is a release that holds all batches up to its own number. What a
    write that was cut off left behind is passed over.
    """
    base = latest_release(spark, f"{path}/snapshots")
    numbers = [n for n in numbered(spark, f"{path}/batches") if n > (base or 0)]
    batches = [batch for n in numbers if finished(spark, batch := f"{path}/batches/{n}")]
    return None if base is None else f"{path}/snapshots/{base}/rows", batches, max([base or 0, *numbers]) + 1
