"""The reconciliation kept current while submissions, published files and download links all keep arriving.

Each stream is reduced to what it can tell once: cited rounds, files and parsed links, de-duplicated by
streaming state that grows with their number, not with the rows read. No watermark is set, as a late
row must still count. The facts go to file sinks, which together with the checkpoints make them
exactly-once. They are few, so the reconciliation is worked out from them at each reading: a round that
stood alone gives way to its pair as soon as both sides are there, whichever came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.operators.catalogue import DATASET_COLUMNS, build_catalogue, catalogue_rounds, classify_links, normalize_datasets
from surveyweave.operators.reconcile import build_reconciliation
from surveyweave.streaming.coverage import run_coverage_stream, run_to_end
from surveyweave.tables import SCHEMAS


def _stream(spark: SparkSession, table: str, source: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).parquet(source)


def run_catalogue_streams(spark: SparkSession, datasets: str, links: str, workdir: str) -> tuple[DataFrame, DataFrame]:
    """Run (or resume) the streams of published files and of links; returns the distinct ones so far.

    Links that can't be parsed go to ``link_rejects`` under ``workdir``.
    """
    w = workdir.rstrip("/")
    files = normalize_datasets(_stream(spark, "datasets", datasets)).dropDuplicates()
    lines = classify_links(_stream(spark, "download_links", links))
    # A file needs one link to count, so further links of it tell nothing new.
    parsed = lines.where(F.col("reason").isNull()).dropDuplicates(["SurveyNum", "FileName"]).select("url")
    run_to_end(files, f"{w}/files", f"{w}/_checkpoints/files")
    run_to_end(parsed, f"{w}/links", f"{w}/_checkpoints/links")
    run_to_end(lines.where(F.col("reason").isNotNull()).select("url", "reason"), f"{w}/link_rejects", f"{w}/_checkpoints/link_rejects")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["datasets"] if f.name in DATASET_COLUMNS)
    return spark.read.schema(fields).parquet(f"{w}/files"), spark.read.schema("url string").parquet(f"{w}/links")


def run_reconciliation_streams(spark: SparkSession, sources: dict[str, str], country_codes: DataFrame,
                               publisher_countries: DataFrame, workdir: str) -> DataFrame:
    """Take in all that has arrived and return the reconciliation of all rows read so far.

    ``sources`` gives the paths of ``submissions``, ``datasets`` and ``download_links``, each a folder or
    glob of Parquet files. A run under the ``workdir`` of an earlier one goes on where that stopped.
    """
    w = workdir.rstrip("/")
    coverage = run_coverage_stream(spark, sources["submissions"], country_codes, f"{w}/citations")
    files, links = run_catalogue_streams(spark, sources["datasets"], sources["download_links"], w)
    return build_reconciliation(coverage, catalogue_rounds(build_catalogue(files, links, publisher_countries)))
