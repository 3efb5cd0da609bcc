"""Reconciliation of cited rounds with catalogue rounds, hand overrides, gaps and the download manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import MODULE_SUFFIXES
from surveyweave.functions.folders import (
    archive_path, data_path, module_folder, sas_file_name, sas_url, stata_file_name, survey_folder,
)
from surveyweave.functions.text import blank
from surveyweave.functions.years import year_span
from surveyweave.operators.catalogue import CATALOGUE_COLUMNS, ROUND_COLUMNS
from surveyweave.operators.coverage import COVERAGE_COLUMNS
from surveyweave.operators.joins import join_null_safe

RECONCILIATION_COLUMNS = COVERAGE_COLUMNS + ROUND_COLUMNS
MANIFEST_COLUMNS = CATALOGUE_COLUMNS + ("FolderName", "SubFolderName")


def _coverage_labels(coverage: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Coverage rows with ``_label``: the override's catalogue label, else the cited year.

    A coverage row with k distinct matching overrides appears k times.
    """
    cov = coverage.select(*COVERAGE_COLUMNS)
    if overrides is None:
        return cov.withColumn("_label", F.col("year"))
    ov = overrides.select(
        F.col("ISO").alias("_o_iso"), F.col("year").alias("_o_year"), F.col("SurveyYearLabel").alias("_o_label")
    ).distinct()
    joined = cov.join(ov, (cov["ISO"] == ov["_o_iso"]) & (cov["year"] == ov["_o_year"]), "left")
    return joined.select(*COVERAGE_COLUMNS, F.coalesce(F.col("_o_label"), F.col("year")).alias("_label"))


def _match_condition(cov: DataFrame, rounds: DataFrame):
    return (cov["_label"] == rounds["SurveyYearLabel"]) & cov["ISO"].eqNullSafe(rounds["ISO3_CountryCode"])


def reconcile(coverage: DataFrame, rounds: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Full outer join of cited rounds and catalogue rounds on (label, ISO); a null ISO matches a null ISO3.

    Without overrides the label is the cited year; with overrides, an overridden (ISO, year) joins on
    the override's catalogue label. Both sides' columns are kept for review.
    """
    cov = _coverage_labels(coverage, overrides)
    r = rounds.select(*ROUND_COLUMNS)
    return cov.join(r, _match_condition(cov, r), "full").select(*RECONCILIATION_COLUMNS)


def build_reconciliation(coverage: DataFrame, rounds: DataFrame) -> DataFrame:
    """Exact reconciliation, before any hand override."""
    return reconcile(coverage, rounds, None)


def apply_overrides(coverage: DataFrame, rounds: DataFrame, overrides: DataFrame) -> DataFrame:
    """Reconciliation after hand overrides re-label near-miss cited years."""
    return reconcile(coverage, rounds, overrides)


def matched_rounds(coverage: DataFrame, rounds: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Catalogue rounds that some cited round matches (directly or through an override)."""
    cov = _coverage_labels(coverage, overrides)
    r = rounds.select(*ROUND_COLUMNS)
    return r.join(cov, _match_condition(cov, r), "left_semi")


def coverage_gaps(coverage: DataFrame, rounds: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Catalogue rounds that no cited round matches: an explicit anti-join rather than a full join
    followed by a null filter, which the optimizer would not rewrite."""
    cov = _coverage_labels(coverage, overrides)
    r = rounds.select(*ROUND_COLUMNS)
    return r.join(cov, _match_condition(cov, r), "left_anti")


def unmatched_coverage(coverage: DataFrame, rounds: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Cited rounds that match no catalogue round under any of their labels."""
    cov = _coverage_labels(coverage, overrides)
    r = rounds.select(*ROUND_COLUMNS)
    matched = cov.join(r, _match_condition(cov, r), "left_semi").select(*COVERAGE_COLUMNS)
    return join_null_safe(coverage.select(*COVERAGE_COLUMNS), matched, list(COVERAGE_COLUMNS), "left_anti")


def build_manifest(gaps: DataFrame, catalogue: DataFrame, suffixes: dict[str, str] = MODULE_SUFFIXES) -> DataFrame:
    """Catalogue files of gap rounds that have an ISO3 code, with survey and module folder names."""
    gap_keys = gaps.where(F.col("ISO3_CountryCode").isNotNull()).select(
        "SurveyYearLabel", "ISO3_CountryCode"
    ).distinct()
    folder = survey_folder(F.col("ISO3_CountryCode"), F.col("SurveyYearLabel"))
    return (
        catalogue.join(gap_keys, ["SurveyYearLabel", "ISO3_CountryCode"], "inner")
        .withColumn("FolderName", folder)
        .withColumn("SubFolderName", module_folder(F.col("FolderName"), F.col("FileType"), suffixes))
        .select(*MANIFEST_COLUMNS)
    )


def folder_collisions(manifest: DataFrame) -> DataFrame:
    """Folder names shared by two or more surveys of the manifest."""
    return (
        manifest.groupBy("FolderName")
        .agg(
            F.count_distinct("SurveyId").alias("n_surveys"),
            F.array_sort(F.collect_set("SurveyId")).alias("survey_ids"),
            F.count(F.lit(1)).alias("n_files"),
        )
        .where(F.col("n_surveys") > 1)
    )


def manifest_paths(manifest: DataFrame, stata_root: str, sas_root: str) -> DataFrame:
    """Stata and SAS data file names, the SAS link, and archive and data paths of each module file."""
    m = manifest.where(F.col("SubFolderName").isNotNull())
    folder, sub = F.col("FolderName"), F.col("SubFolderName")
    return m.select(
        "SurveyId", "FileType", "FolderName", "SubFolderName", "url",
        stata_file_name(F.col("FileName")).alias("stata_file"),
        archive_path(stata_root, folder, sub).alias("stata_archive"),
        data_path(stata_root, folder, sub, stata_file_name(F.col("FileName"))).alias("stata_path"),
        sas_url(F.col("url")).alias("sas_url"),
        sas_file_name(F.col("FileName")).alias("sas_file"),
        archive_path(sas_root, folder, sub).alias("sas_archive"),
        data_path(sas_root, folder, sub, sas_file_name(F.col("FileName"))).alias("sas_path"),
    )


def year_labels(datasets: DataFrame, citations: DataFrame) -> DataFrame:
    """Distinct labels among catalogue labels and cited years, as spans: ``label, start_year, end_year``."""
    labels = (
        datasets.select(F.col("SurveyYearLabel").alias("label"))
        .unionByName(citations.select(F.col("year").alias("label")))
        .distinct()
    )
    start, end = year_span(F.col("label"))
    return labels.select("label", start.alias("start_year"), end.alias("end_year"))


def candidate_matches(coverage: DataFrame, rounds: DataFrame) -> DataFrame:
    """Cited (ISO, year) without an exact round, with each uncited round of the same country whose span overlaps.

    The pairing is an equi-join on the country code with an overlap filter, so each country's
    candidates are compared only with that country's citations.
    """
    cov = coverage.where(F.col("ISO").isNotNull()).select("ISO", "year").distinct()
    r = rounds.select("SurveyYearLabel", "ISO3_CountryCode")
    exact = (cov["year"] == r["SurveyYearLabel"]) & (cov["ISO"] == r["ISO3_CountryCode"])
    cited = cov.join(r, exact, "left_anti")
    candidates = r.where(F.col("ISO3_CountryCode").isNotNull()).join(cov, exact, "left_anti").distinct()

    cs, ce = year_span(F.col("year"))
    rs, re_ = year_span(F.col("SurveyYearLabel"))
    cited = cited.select("ISO", "year", cs.alias("_cs"), ce.alias("_ce")).where(F.col("_cs").isNotNull())
    candidates = candidates.select(
        F.col("ISO3_CountryCode").alias("_iso"), "SurveyYearLabel", rs.alias("_rs"), re_.alias("_re")
    ).where(F.col("_rs").isNotNull())
    return cited.join(
        candidates,
        (cited["ISO"] == candidates["_iso"]) & (cited["_cs"] <= candidates["_re"]) & (candidates["_rs"] <= cited["_ce"]),
        "inner",
    ).withColumn("overlap", (F.least("_ce", "_re") - F.greatest("_cs", "_rs") + 1).cast("long"))


def suggest_matches(coverage: DataFrame, rounds: DataFrame) -> DataFrame:
    """Proposed overrides: of each cited round's candidates, the one with the latest end, then latest start,
    then least label."""
    pairs = candidate_matches(coverage, rounds)
    best = F.min(F.struct(-F.col("_re"), -F.col("_rs"), F.col("SurveyYearLabel")))
    return pairs.groupBy("ISO", "year").agg(
        best["SurveyYearLabel"].alias("SurveyYearLabel"),
        F.count_distinct("SurveyYearLabel").alias("n_candidates"),
    )


def validate_overrides(overrides: DataFrame, coverage: DataFrame, rounds: DataFrame) -> DataFrame:
    """Status of each distinct override: 'no_round', 'no_citation', 'conflict' or 'ok', with copies."""
    ov = overrides.groupBy("ISO", "year", "SurveyYearLabel").agg(F.count(F.lit(1)).alias("n_copies"))
    round_keys = rounds.select(
        F.col("ISO3_CountryCode").alias("ISO"), "SurveyYearLabel", F.lit(True).alias("_has_round")
    ).distinct()
    cited_keys = coverage.select("ISO", "year", F.lit(True).alias("_has_citation")).distinct()
    labels_per_key = ov.groupBy("ISO", "year").agg(F.count_distinct("SurveyYearLabel").alias("_n_labels"))
    flagged = (
        ov.join(round_keys, ["ISO", "SurveyYearLabel"], "left")
        .join(cited_keys, ["ISO", "year"], "left")
        .join(labels_per_key, ["ISO", "year"], "left")
    )
    status = (
        F.when(F.col("_has_round").isNull(), "no_round")
        .when(F.col("_has_citation").isNull(), "no_citation")
        .when(F.col("_n_labels") > 1, "conflict")
        .otherwise("ok")
    )
    return flagged.select("ISO", "year", "SurveyYearLabel", status.alias("status"), "n_copies")


def coverage_by_country(coverage: DataFrame, rounds: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per publisher ISO3 code (null is a group): rounds, exact and override matches, gaps, and
    cited rounds of the code that match nothing."""
    r = rounds.select(*ROUND_COLUMNS)
    exact = matched_rounds(coverage, r, None).withColumn("_exact", F.lit(1))
    anym = matched_rounds(coverage, r, overrides).withColumn("_matched", F.lit(1))
    flagged = join_null_safe(r, exact, list(ROUND_COLUMNS), "left")
    flagged = join_null_safe(flagged, anym, list(ROUND_COLUMNS), "left")
    per_code = flagged.groupBy("ISO3_CountryCode").agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.count("_exact").alias("n_exact"),
        F.count("_matched").alias("n_matched"),
    ).withColumn("n_gaps", F.col("n_rounds") - F.col("n_matched"))
    unmatched = (
        unmatched_coverage(coverage, r, overrides)
        .select("ISO", "year", "country").distinct()
        .groupBy(F.col("ISO").alias("ISO3_CountryCode"))
        .agg(F.count(F.lit(1)).alias("n_cited_unmatched"))
    )
    out = join_null_safe(per_code, unmatched, ["ISO3_CountryCode"], "left")
    return out.select(
        "ISO3_CountryCode", "n_rounds", "n_exact", "n_matched", "n_gaps",
        F.coalesce(F.col("n_cited_unmatched"), F.lit(0)).cast("bigint").alias("n_cited_unmatched"),
    )


def gaps_without_iso(gaps: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Gap rounds that cannot enter the manifest because their country has no ISO3 code."""
    keys = ["SurveyYearLabel", "DHS_CountryCode", "CountryName"]
    g = gaps.where(F.col("ISO3_CountryCode").isNull()).select(*keys)
    files = (
        catalogue.where(F.col("ISO3_CountryCode").isNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("SurveyId").alias("n_surveys"))
    )
    out = g.join(files, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("n_surveys"), F.lit(0)).cast("bigint").alias("n_surveys"),
    )


def merge_sheets(earlier: DataFrame, edited: DataFrame, new: DataFrame) -> DataFrame:
    """The cited year of each catalogue round in three reconciliation sheets, and the one that counts.

    An edit is a year that differs between ``earlier`` and its copy ``edited``. It is carried over to the
    ``new`` sheet. ``status`` is ``withdrawn`` where that lacks the round, ``conflict`` where its own year
    is neither the earlier nor the edited one, ``edited`` or ``as_new``. Blank years count as null.
    """
    sheets = {"earlier": earlier, "edited": edited, "new": new}
    rows = reduce(DataFrame.unionByName, (
        sheet.where(~blank(F.col("SurveyYearLabel"))).select(
            *ROUND_COLUMNS, F.when(~blank(F.col("year")), F.col("year")).alias("_year"), F.lit(name).alias("_sheet"))
        for name, sheet in sheets.items()
    ))
    rounds = rows.groupBy(*ROUND_COLUMNS).agg(
        *(F.max(F.when(F.col("_sheet") == name, F.col("_year"))).alias(f"{name}_year") for name in sheets),
        F.bool_or(F.col("_sheet") == "new").alias("_listed"),
    )
    before, by_hand, now = (F.col(f"{name}_year") for name in sheets)
    edit = ~before.eqNullSafe(by_hand)
    status = (
        F.when(~F.col("_listed"), "withdrawn").when(edit & ~now.eqNullSafe(before) & ~now.eqNullSafe(by_hand), "conflict")
        .when(edit, "edited").otherwise("as_new")
    )
    return rounds.select(
        *ROUND_COLUMNS, "earlier_year", "edited_year", "new_year", F.when(edit, by_hand).otherwise(now).alias("year"),
        status.alias("status"),
    )


def _plain(text: Column) -> Column:
    """Lower case, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def missed_citations(gaps: DataFrame, manifest: DataFrame, submissions: DataFrame, country_codes: DataFrame,
                     aliases: dict[str, str]) -> DataFrame:
    """Gap rounds that some note does name, though citation parsing missed or misread it.

    A note names a round when it starts with a name of the country, 'DHS' and the round's label,
    whatever the case and spacing. Notes are reduced to (name, label) first and meet the rounds in
    equi-joins. Each round comes with the submissions that name it and the files planned for it.
    """
    key = ["SurveyYearLabel", "ISO3_CountryCode"]
    names = country_codes.select(F.col("COUNTRY_ID").alias("ISO3_CountryCode"), F.col("COUNTRY_NAME_EN").alias("_n"))
    also = F.array(*(F.when(F.col("_n") == name, alias) for alias, name in aliases.items()))
    names = names.select(
        "ISO3_CountryCode", F.explode(F.array_compact(F.concat(F.array("_n"), also))).alias("_n")
    ).select("ISO3_CountryCode", _plain(F.col("_n")).alias("_name")).distinct()
    pattern = r"(?s)^(.*?) dhs ([0-9-]*[0-9])"
    note = _plain(F.col("NOTE"))
    named = submissions.where(F.col("NOTE").isNotNull()).select(
        "submission_id", F.regexp_extract(note, pattern, 1).alias("_name"),
        F.regexp_extract(note, pattern, 2).alias("SurveyYearLabel"),
    ).where(F.col("SurveyYearLabel") != "")
    counts = named.join(names, "_name").groupBy(*key).agg(F.count_distinct("submission_id").alias("n_submissions"))
    files = manifest.groupBy(*key).agg(F.count("*").alias("n_files"))
    return gaps.join(counts, key).join(files, key, "left").select(
        *ROUND_COLUMNS, "n_submissions", F.coalesce("n_files", F.lit(0).cast("bigint")).alias("n_files")
    )


def review_sheet(reconciliation: DataFrame, suggestions: DataFrame, overrides: DataFrame) -> DataFrame:
    """One-sided reconciliation rows for a person to review, with the rule's suggestion and any override."""
    one_sided = reconciliation.where(F.col("year").isNull() != F.col("SurveyYearLabel").isNull())
    cited_only = F.col("SurveyYearLabel").isNull()
    side = F.when(cited_only, "cited_only").otherwise("round_only")
    sug = suggestions.select(
        F.col("ISO").alias("_s_iso"), F.col("year").alias("_s_year"), F.col("SurveyYearLabel").alias("_suggested")
    )
    ov = overrides.groupBy(F.col("ISO").alias("_o_iso"), F.col("year").alias("_o_year")).agg(
        F.min("SurveyYearLabel").alias("_override")
    )
    joined = (
        one_sided.withColumn("side", side)
        .join(sug, (F.col("side") == "cited_only") & (F.col("ISO") == sug["_s_iso"]) & (F.col("year") == sug["_s_year"]), "left")
        .join(ov, (F.col("side") == "cited_only") & (F.col("ISO") == ov["_o_iso"]) & (F.col("year") == ov["_o_year"]), "left")
    )
    return joined.select("side", *RECONCILIATION_COLUMNS, F.col("_suggested").alias("suggested"), F.col("_override").alias("override"))
