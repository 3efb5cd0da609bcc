"""Coverage kept current while submissions arrive, with Structured Streaming.

Submissions are read as a file stream. Each micro-batch is parsed with the same column expressions
as the batch jobs; rejected notes go to their own sink as they arrive. Cited rounds are de-duplicated
by streaming state keyed on (year, country, ISO): the state holds one entry per distinct round, so
it grows with the number of rounds, not with the submissions, and no watermark is used because a
late submission must still count. File sinks plus checkpoints make every output exactly-once: a
stopped job restarted from its checkpoint neither loses nor repeats rows.

The gap job joins each cited round (directly, or through a hand override) to the static catalogue
rounds and appends every newly covered round once; the current gaps are the catalogue rounds
without such a removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.constants import COUNTRY_ALIASES
from surveyweave.operators.catalogue import ROUND_COLUMNS
from surveyweave.operators.coverage import COVERAGE_COLUMNS, classify_submissions, resolve_names
from surveyweave.operators.joins import join_null_safe
from surveyweave.tables import SCHEMAS


def submission_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Submissions under ``source`` (a folder or glob of Parquet files) as a stream, all waiting files at a time by default."""
    stream = spark.readStream.schema(SCHEMAS["submissions"])
    return (stream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else stream).parquet(source)


def run_to_end(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available, in as many micro-batches as the source allows, then stop."""
    query = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def coverage_stream(stream: DataFrame, country_codes: DataFrame, aliases: dict[str, str] = COUNTRY_ALIASES) -> tuple[DataFrame, DataFrame]:
    """(new cited rounds, rejected notes) as streaming frames."""
    classified = classify_submissions(stream)
    rejects = classified.where(F.col("status") == "rejected").select("submission_id", "NOTE", "reason", "received_at")
    cited = classified.where(F.col("status") == "cited").select("submission_id", "country", "year")
    rounds = resolve_names(cited, country_codes, aliases).select(*COVERAGE_COLUMNS).dropDuplicates()
    return rounds, rejects


def run_coverage_stream(spark: SparkSession, source: str, country_codes: DataFrame, workdir: str,
                        aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Run (or resume) the coverage stream under ``workdir`` and return the coverage so far."""
    w = workdir.rstrip("/")
    rounds, rejects = coverage_stream(submission_stream(spark, source), country_codes, aliases)
    run_to_end(rejects, f"{w}/rejects", f"{w}/_checkpoints/rejects")
    run_to_end(rounds, f"{w}/coverage", f"{w}/_checkpoints/coverage")
    return spark.read.schema("year string, country string, ISO string").parquet(f"{w}/coverage")


def covered_rounds_stream(stream: DataFrame, country_codes: DataFrame, rounds: DataFrame, overrides: DataFrame | None,
                          aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Catalogue rounds as they become covered by a streamed citation (each emitted once)."""
    classified = classify_submissions(stream)
    cited = classified.where(F.col("status") == "cited").select("submission_id", "country", "year")
    cov = resolve_names(cited, country_codes, aliases).select(*COVERAGE_COLUMNS)
    if overrides is not None:
        ov = overrides.select(
            F.col("ISO").alias("_o_iso"), F.col("year").alias("_o_year"), F.col("SurveyYearLabel").alias("_o_label")
        ).distinct()
        cov = cov.join(ov, (cov["ISO"] == ov["_o_iso"]) & (cov["year"] == ov["_o_year"]), "left")
        cov = cov.select("ISO", F.coalesce(F.col("_o_label"), F.col("year")).alias("_label"))
    else:
        cov = cov.select("ISO", F.col("year").alias("_label"))
    r = rounds.select(*ROUND_COLUMNS)
    matched = cov.join(
        r, (cov["_label"] == r["SurveyYearLabel"]) & cov["ISO"].eqNullSafe(r["ISO3_CountryCode"]), "inner"
    )
    return matched.select(*ROUND_COLUMNS).dropDuplicates()


def run_gap_stream(spark: SparkSession, source: str, country_codes: DataFrame, rounds: DataFrame,
                   overrides: DataFrame | None, workdir: str, aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Run (or resume) the gap stream under ``workdir``; return the rounds still uncited."""
    w = workdir.rstrip("/")
    covered = covered_rounds_stream(submission_stream(spark, source), country_codes, rounds, overrides, aliases)
    run_to_end(covered, f"{w}/covered", f"{w}/_checkpoints/covered")
    removed = spark.read.schema(
        "SurveyYearLabel string, DHS_CountryCode string, CountryName string, ISO3_CountryCode string"
    ).parquet(f"{w}/covered")
    return join_null_safe(rounds.select(*ROUND_COLUMNS), removed, list(ROUND_COLUMNS), "left_anti")
