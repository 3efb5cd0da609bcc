"""Intermediate tables in the session's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyweave.session import new_run_dir

ROWS_PER_TASK = 4000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once as Parquet under ``spark.checkpoint.dir`` and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks are worth starting for ``rows`` rows: one for each core, more for large tables.

    ``coalesce`` to this number spares jobs of many steps the cost of starting a task and writing a
    file for each shuffle partition that holds a few rows. It leaves large tables as they are.
    """
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)
