"""Exports of pipeline tables to headed CSV, verified by reading them back by column name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.operators.joins import save_table
from surveyweave.sources.csv import scan_csv, write_table


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows the same number of times (nulls equal nulls)."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def export_and_verify(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV to a new folder under ``out_dir/<name>``, read it back by header name, and report
    rows written, rows read and whether they are equal as multisets."""
    export, report = f"export-{uuid.uuid4().hex}", []
    for name, df in tables.items():
        # Compute the rows once; the write and the comparison both read the saved copy.
        saved = save_table(df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]), f"export-{name}")
        path = f"{out_dir.rstrip('/')}/{name}/{export}"
        write_table(saved, path)
        back = scan_csv(spark, path, saved.columns)
        report.append((name, saved.count(), back.count(), multiset_equal(saved, back)))
    return spark.createDataFrame(report, "table string, n_written bigint, n_read bigint, equal boolean")
