"""Coverage: the survey rounds that data submissions cite, resolved to reference country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import CITATION_PATTERN, COUNTRY_ALIASES
from surveyweave.functions.citations import citation_parts, citation_status, replace_aliases

COVERAGE_COLUMNS = ("year", "country", "ISO")


def classify_submissions(submissions: DataFrame, pattern: str = CITATION_PATTERN) -> DataFrame:
    """Every submission row with ``status`` ('cited', 'rejected', 'other_source'), ``reason``,
    and the cited ``country`` and ``year`` (null unless cited)."""
    parts = citation_parts(F.col("NOTE"), pattern)
    status, reason = citation_status(F.col("NOTE"), F.col("_tokens"))
    return (
        submissions.select("submission_id", "NOTE", "received_at")
        .withColumn("_tokens", parts["tokens"])
        .withColumns({"status": status, "reason": reason})
        .withColumns({
            "country": F.when(F.col("status") == "cited", F.get(F.col("_tokens"), 0)),
            "year": F.when(F.col("status") == "cited", F.get(F.col("_tokens"), 2)),
        })
        .drop("_tokens")
    )


def parse_citations(submissions: DataFrame, pattern: str = CITATION_PATTERN) -> DataFrame:
    """Submissions whose note cites a survey: ``submission_id, NOTE, country, year``."""
    return (
        classify_submissions(submissions, pattern)
        .where(F.col("status") == "cited")
        .select("submission_id", "NOTE", "country", "year")
    )


def citation_rejects(submissions: DataFrame, pattern: str = CITATION_PATTERN) -> DataFrame:
    """Quarantine: null notes and citations of fewer than three tokens: ``submission_id, NOTE, reason``."""
    return (
        classify_submissions(submissions, pattern)
        .where(F.col("status") == "rejected")
        .select("submission_id", "NOTE", "reason")
    )


def resolve_names(df: DataFrame, country_codes: DataFrame, aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Replace aliased ``country`` names, then add ``ISO`` from the reference list (exact name match)."""
    dim = country_codes.select(F.col("COUNTRY_NAME_EN").alias("_name"), F.col("COUNTRY_ID").alias("ISO"))
    renamed = df.withColumn("country", replace_aliases(F.col("country"), aliases))
    return renamed.join(dim, renamed["country"] == dim["_name"], "left").drop("_name")


def resolved_citations(
    submissions: DataFrame,
    country_codes: DataFrame,
    aliases: dict[str, str] = COUNTRY_ALIASES,
    pattern: str = CITATION_PATTERN,
) -> DataFrame:
    """Cited rows with ``submission_id, country, year, ISO, received_at``; repeats stay."""
    cited = (
        classify_submissions(submissions, pattern)
        .where(F.col("status") == "cited")
        .select("submission_id", "country", "year", "received_at")
    )
    return resolve_names(cited, country_codes, aliases).select(
        "submission_id", "country", "year", "ISO", "received_at"
    )


def resolve_countries(submissions: DataFrame, country_codes: DataFrame, aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """One row per citing submission row: ``submission_id, country, year, ISO`` (ISO null if unknown)."""
    return resolved_citations(submissions, country_codes, aliases).select("submission_id", "country", "year", "ISO")


def build_coverage(resolved: DataFrame) -> DataFrame:
    """Distinct cited rounds ``year, country, ISO``; map-side partial aggregation absorbs hot rounds."""
    return resolved.select(*COVERAGE_COLUMNS).distinct()


def unmatched_countries(resolved: DataFrame) -> DataFrame:
    """Cited names with no reference code, with how often and when they were cited."""
    return (
        resolved.where(F.col("ISO").isNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("submission_id").alias("n_submissions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def citation_activity(resolved: DataFrame) -> DataFrame:
    """Per cited round: citing rows, distinct submissions, and the arrival period."""
    return resolved.groupBy(*COVERAGE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("submission_id").alias("n_submissions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def validate_submissions(
    submissions: DataFrame,
    country_codes: DataFrame,
    aliases: dict[str, str] = COUNTRY_ALIASES,
    pattern: str = CITATION_PATTERN,
) -> DataFrame:
    """One row per submission id: copies, status and whether its citation resolved to a code.

    Status is a property of the note, so it is computed per row and the copies are folded by one
    partially-aggregated group-by; no join against the parsed or rejected sets is needed.
    """
    classified = resolve_names(classify_submissions(submissions, pattern), country_codes, aliases)
    rank = F.when(F.col("status") == "rejected", 3).when(F.col("status") == "cited", 2).otherwise(1)
    return (
        classified.groupBy("submission_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.max(rank).alias("_rank"),
            F.bool_or((F.col("status") == "cited") & F.col("ISO").isNotNull()).alias("_resolved"),
        )
        .select(
            "submission_id",
            "n_copies",
            F.when(F.col("_rank") == 3, "rejected").when(F.col("_rank") == 2, "cited")
            .otherwise("other_source").alias("status"),
            ((F.col("_rank") == 2) & F.coalesce(F.col("_resolved"), F.lit(False))).alias("resolved"),
        )
    )
