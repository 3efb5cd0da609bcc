"""Named jobs over a folder of archive tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet file per table (see :mod:`surveyweave.tables`). Jobs that write (the
ingest runs, the codebook store, CSV exports, streams) use a fresh folder under the session's
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.constants import HOUSEHOLD, MEN, SAS, STATA, WOMEN
from surveyweave.operators import catalogue as cat
from surveyweave.operators import codebook as cb
from surveyweave.operators import coverage as cov
from surveyweave.operators import files as fl
from surveyweave.operators import history
from surveyweave.operators import modules as mod
from surveyweave.operators import names, pairing
from surveyweave.operators import reconcile as rec
from surveyweave.operators import reports
from surveyweave.operators.joins import save_table
from surveyweave.operators.link import link_modules as _link_modules
from surveyweave.plans import ingest as ing
from surveyweave.plans.survey import SurveyPlan
from surveyweave.session import apply_recommended_conf, new_run_dir
from surveyweave.sources.listing import scan_tree
from surveyweave.tables import SurveyTables


def _plan(spark: SparkSession, root: str, use_overrides: bool = True) -> SurveyPlan:
    apply_recommended_conf(spark)
    return SurveyPlan(SurveyTables(spark, root), use_overrides=use_overrides)


# -- catalogue ----------------------------------------------------------------------------------

def build_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Downloadable files: published files with a parsed link and a matching publisher country.

    The distinct rounds of the catalogue are saved beside it.
    """
    p = _plan(spark, root)
    save_table(p.rounds, "catalogue-rounds")
    return p.catalogue


def parse_download_links(spark: SparkSession, root: str) -> DataFrame:
    """Survey number and archive name of each non-blank saved link."""
    return cat.parse_download_links(_plan(spark, root).t.download_links)


def link_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Saved links from which a survey number or archive name cannot be parsed."""
    return cat.link_rejects(_plan(spark, root).t.download_links)


def attach_urls(spark: SparkSession, root: str) -> DataFrame:
    """Published files paired with each of their download links."""
    t = _plan(spark, root).t
    return cat.attach_urls(t.datasets, cat.parse_download_links(t.download_links))


def attach_iso(spark: SparkSession, root: str) -> DataFrame:
    """Linked files with the publisher's ISO3 code; code/name mismatches drop out."""
    t = _plan(spark, root).t
    return cat.attach_iso(cat.attach_urls(t.datasets, cat.parse_download_links(t.download_links)), t.publisher_countries)


def catalogue_drops(spark: SparkSession, root: str) -> DataFrame:
    """Published files that never reach the catalogue, with the reason."""
    t = _plan(spark, root).t
    return cat.catalogue_drops(t.datasets, t.download_links, t.publisher_countries)


def catalogue_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct survey rounds the catalogue offers."""
    return _plan(spark, root).rounds


def survey_file_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued survey: which module files are offered and how many other files."""
    return cat.survey_file_matrix(_plan(spark, root).catalogue)


def parse_year_label(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue labels and cited years as first and last calendar years."""
    p = _plan(spark, root)
    return rec.year_labels(p.t.datasets, cov.parse_citations(p.t.submissions))


# -- coverage -----------------------------------------------------------------------------------

def parse_citations(spark: SparkSession, root: str) -> DataFrame:
    """Cited country and year of each submission note citing a survey."""
    return cov.parse_citations(_plan(spark, root).t.submissions)


def citation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Submissions with a null note or a citation of fewer than three tokens."""
    return cov.citation_rejects(_plan(spark, root).t.submissions)


def resolve_countries(spark: SparkSession, root: str) -> DataFrame:
    """Cited country names resolved to reference codes after alias fixes."""
    t = _plan(spark, root).t
    return cov.resolve_countries(t.submissions, t.country_codes)


def build_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cited rounds: year, country, ISO; saved and read back."""
    return save_table(_plan(spark, root).coverage, "coverage")


def unmatched_countries(spark: SparkSession, root: str) -> DataFrame:
    """Cited names with no reference code, with counts and arrival period."""
    return cov.unmatched_countries(_plan(spark, root).resolved_citations)


def suggest_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Reference countries that unmatched cited names may mean, by similar spelling."""
    p = _plan(spark, root)
    return names.suggest_country_names(cov.unmatched_countries(p.resolved_citations), p.t.country_codes)


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Per submission id: copies, citation status, and whether it resolved."""
    t = _plan(spark, root).t
    return cov.validate_submissions(t.submissions, t.country_codes)


def citation_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per cited round: citing rows, distinct submissions and arrival period."""
    return cov.citation_activity(_plan(spark, root).resolved_citations)


# -- reconciliation -----------------------------------------------------------------------------

def build_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of cited rounds with catalogue rounds on exact label and ISO; saved and read back."""
    return save_table(_plan(spark, root).reconciliation, "reconciliation")


def apply_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation after hand overrides re-label near-miss cited years.

    Overrides are checked first; a warning says how many of them match nothing or contradict others.
    """
    p = _plan(spark, root)
    faulty = rec.validate_overrides(p.t.overrides, p.coverage, p.rounds).where("status != 'ok'").count()
    if faulty:
        warnings.warn(f"{faulty} overrides need a look; the validate_overrides job lists them", stacklevel=2)
    return p.overridden


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rounds that no submission cites, after overrides."""
    return _plan(spark, root).gaps


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue files of the gap rounds, with survey and module folder names."""
    return _plan(spark, root).manifest


def entry_gap_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a first run, before any hand override."""
    return _plan(spark, root, use_overrides=False).manifest


def folder_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Folder names that two or more manifest surveys would share."""
    return rec.folder_collisions(_plan(spark, root).manifest)


def manifest_paths(spark: SparkSession, root: str) -> DataFrame:
    """File names, SAS link and tree paths of every manifest module file."""
    return _plan(spark, root).paths


def suggest_matches(spark: SparkSession, root: str) -> DataFrame:
    """Proposed overrides for cited rounds without an exact catalogue match."""
    p = _plan(spark, root)
    return rec.suggest_matches(p.coverage, p.rounds)


def pair_rounds_once(spark: SparkSession, root: str) -> DataFrame:
    """Near-miss cited rounds paired one to one with catalogue rounds, with the greatest overlap in years."""
    p = _plan(spark, root)
    candidates = rec.candidate_matches(p.coverage, p.rounds)
    return pairing.pair_rounds_once(candidates.select("ISO", "year", "SurveyYearLabel", "overlap"))


def validate_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Status of each hand override against citations and the catalogue."""
    p = _plan(spark, root)
    return rec.validate_overrides(p.t.overrides, p.coverage, p.rounds)


def coverage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher ISO3 code: rounds matched exactly, after overrides, and gaps."""
    p = _plan(spark, root)
    return rec.coverage_by_country(p.coverage, p.rounds, p.t.overrides)


def gaps_without_iso(spark: SparkSession, root: str) -> DataFrame:
    """Gap rounds kept out of the manifest for lack of an ISO3 code."""
    p = _plan(spark, root)
    return rec.gaps_without_iso(p.gaps, p.catalogue)


def review_sheet(spark: SparkSession, root: str) -> DataFrame:
    """One-sided reconciliation rows with the rule's suggestion and any existing override; saved and read back."""
    p = _plan(spark, root)
    sheet = rec.review_sheet(p.reconciliation, rec.suggest_matches(p.coverage, p.rounds), p.t.overrides)
    return save_table(sheet, "review-sheet")


def missed_citations(spark: SparkSession, root: str) -> DataFrame:
    """Rounds planned for download that a submission's note names after all."""
    p = _plan(spark, root)
    return rec.missed_citations(p.gaps, p.manifest, p.t.submissions, p.t.country_codes, p.aliases)


# -- download tree ------------------------------------------------------------------------------

def list_survey_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under the Stata and SAS roots with folder, module folder and area."""
    return _plan(spark, root).files.drop("length", "head")


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file as documentation or microdata, and its reader."""
    return fl.classify_files(_plan(spark, root).t.file_listing)


def archive_validation(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded archives checked for a ZIP signature; error pages quarantined."""
    return _plan(spark, root).archives


def pending_archives(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files whose Stata archive is missing or invalid: the fetch work list."""
    return _plan(spark, root).pending_archives


def file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per data file: readable or not, and decoded rows."""
    return _plan(spark, root).status


RAW_TREE = fl.TreeLayout("stata_files", "sas_files", "result_csv")


def check_download_tree(spark: SparkSession, folder: str, layout: fl.TreeLayout = RAW_TREE) -> DataFrame:
    """Archives and data files of a real download folder, sound or not; the unsound ones are saved apart.

    ``layout`` names the roots below ``folder``. No more than the first bytes of a file are read.
    """
    apply_recommended_conf(spark)
    checked = save_table(fl.check_tree(fl.list_survey_files(scan_tree(spark, folder), layout)), "checked-tree")
    save_table(checked.where("not ok"), "download-again")
    return checked


def publisher_file_history(spark: SparkSession, root: str) -> DataFrame:
    """When each published file appeared, changed, vanished or came back; damaged pages and snapshots with
    pages missing are saved apart."""
    pages = save_table(history.read_pages(_plan(spark, root).t.publisher_responses), "publisher-pages")
    save_table(pages.where("not valid").select("response_id", "saved_at", "body"), "damaged-pages")
    save_table(history.snapshots(pages).where("not whole"), "partial-snapshots")
    return history.publisher_file_history(pages)


def outdated_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads to fetch again, as the publisher has re-issued or withdrawn them; saved and read back."""
    p = _plan(spark, root)
    rows = history.outdated_downloads(
        publisher_file_history(spark, root), p.paths, save_table(p.archives, "archives"), p.t.file_listing
    )
    return save_table(rows, "outdated-downloads")


def resolve_files(spark: SparkSession, root: str) -> DataFrame:
    """Each data file's manifest entry by upper-cased name."""
    return _plan(spark, root).resolved_files


def pending_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Stata survey folders without an earlier result."""
    return _plan(spark, root).pending_surveys


def _resume_plan(p: SurveyPlan, store: str | None) -> DataFrame:
    done = None if store is None else ing.finished_folders(ing.IngestStore(p.spark, store), p)
    return fl.resume_plan(p.manifest, p.pending_archives, p.t.file_listing, p.layout, done)


def resume_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Restart plan per manifest folder: skip, fetch or process. Folders that ``store``, the folder of
    earlier ingest runs, holds a whole and current result of are skipped."""
    return _resume_plan(_plan(spark, root), store)


def retry_manifest(spark: SparkSession, root: str) -> DataFrame:
    """SAS retry list: all manifest files of pending folders with a failed Stata file."""
    return _plan(spark, root).retry


def failed_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable data files per folder and format."""
    return fl.failed_surveys(_plan(spark, root).status_light)


def linkable_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Folders with at least two readable files in a format."""
    return _plan(spark, root).linkable


def survey_inventory(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One status line per manifest folder; ``store`` as in ``resume_ingest``."""
    p = _plan(spark, root)
    plan = _resume_plan(p, store)
    return fl.survey_inventory(p.manifest, p.archives, p.status_light, p.t.file_listing, plan, p.layout)


# -- module rows --------------------------------------------------------------------------------

def harmonize_keys(spark: SparkSession, root: str) -> DataFrame:
    """All module rows in one keyed shape."""
    t = _plan(spark, root).t
    return mod.harmonize_keys(t.household_members, t.women_records, t.men_records)


def apply_value_labels(spark: SparkSession, root: str) -> DataFrame:
    """Respondent answers replaced by their own file's label text."""
    t = _plan(spark, root).t
    return mod.apply_value_labels(t.women_records, t.men_records, t.value_labels)


def read_modules(spark: SparkSession, root: str) -> DataFrame:
    """Module rows of the manifest's decodable files, stamped and labelled."""
    return _plan(spark, root).read_modules()


def module_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Module files with null key parts."""
    t = _plan(spark, root).t
    return mod.module_key_nulls(mod.harmonize_keys(t.household_members, t.women_records, t.men_records))


def module_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Person keys held by several rows of one module file."""
    t = _plan(spark, root).t
    return mod.module_key_duplicates(t.household_members, t.women_records, t.men_records)


def orphan_respondents(spark: SparkSession, root: str) -> DataFrame:
    """Respondents without a household member of the same key."""
    return mod.orphan_respondents(_plan(spark, root).read_modules())


def respondent_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of respondents finding their household member, per survey, format and module."""
    return mod.respondent_match_rate(_plan(spark, root).read_modules())


def survey_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows, keys and files per survey, module and format, with shares."""
    return mod.survey_row_counts(_plan(spark, root).read_modules())


def answer_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each literacy answer text."""
    return mod.answer_frequencies(_plan(spark, root).read_modules())


def approx_persons_per_survey(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons per survey."""
    return mod.approx_persons_per_survey(_plan(spark, root).read_modules())


def link_modules(spark: SparkSession, root: str) -> DataFrame:
    """Person rows of the Stata module rows of every survey."""
    return _link_modules(_plan(spark, root).read_modules((STATA,)))


# Household context, age, schooling and literacy.
DEMOGRAPHIC_VARIABLES = (
    "hv104", "hv105", "hv106", "hv270", "v012", "v133", "v155", "mv012", "mv133", "mv155",
)


def link_selected_variables(spark: SparkSession, root: str,
                            variables: tuple[str, ...] = DEMOGRAPHIC_VARIABLES) -> DataFrame:
    """Person rows as of ``link_modules``, with the listed variables in place of the default ones."""
    p = _plan(spark, root)
    tables = {HOUSEHOLD: p.t.household_members, WOMEN: p.t.women_records, MEN: p.t.men_records}
    payloads = mod.selected_payloads(tables, variables)
    rows = mod.stamp_provenance(mod.selected_rows(tables, p.t.value_labels, payloads), p.decodable((STATA,)))
    columns = ("SURVEY", "HV001", "HV002", "HVIDX", "FolderName", *(c for names in payloads.values() for c in names))
    return _link_modules(rows, payloads=payloads, columns=columns)


def link_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Person rows of pending, linkable Stata folders; the status of all files and the codebook rows of
    readable ones are saved beside them."""
    p = _plan(spark, root)
    store = _store(spark, "link")
    store.write_table(p.status, "file_status")
    store.codebook.merge(p.codebook((STATA,)))
    return ing.link_surveys(p, STATA)


# -- codebook -----------------------------------------------------------------------------------

def codebook(spark: SparkSession, root: str) -> DataFrame:
    """Variable labels of decoded files' whitelisted variables, with provenance."""
    return _plan(spark, root).codebook()


def response_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Value labels of whitelisted variables in decodable Stata files; saved and read back."""
    p = _plan(spark, root)
    return save_table(cb.response_codebook(p.t.value_labels, p.decodable((STATA,)), p.variables), "response-codebook")


def merge_codebook(spark: SparkSession, root: str) -> DataFrame:
    """The Stata codebook stored, then the SAS rows merged into a new version."""
    p = _plan(spark, root)
    store = cb.CodebookStore(spark, new_run_dir(spark, "codebook"))
    store.merge(p.codebook((STATA,)))
    return store.merge(p.codebook((SAS,)))


def codebook_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Whitelisted variables labelled differently across files."""
    return cb.codebook_label_conflicts(_plan(spark, root).codebook())


def file_variables(spark: SparkSession, root: str) -> DataFrame:
    """Which whitelisted variables each decodable file holds, and their spelling."""
    p = _plan(spark, root)
    return cb.file_variables(p.t.variable_labels, p.decodable())


# -- ingest runs --------------------------------------------------------------------------------

def _store(spark: SparkSession, name: str) -> ing.IngestStore:
    return ing.IngestStore(spark, new_run_dir(spark, name))


def ingest_primary(spark: SparkSession, root: str) -> DataFrame:
    """Stata run: results per folder, codebook, retry list; the rows written."""
    return ing.ingest_primary(_plan(spark, root), _store(spark, "ingest"))


def ingest_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Stata run, then the SAS retry of failed folders; the rows the retry wrote."""
    p = _plan(spark, root)
    store = _store(spark, "ingest")
    ing.ingest_primary(p, store)
    return ing.ingest_fallback(p, store)


def ingest_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Final person rows of the folders processed by both runs."""
    return ing.ingest_end_to_end(_plan(spark, root), _store(spark, "ingest"))


def ingest_row_accounts(spark: SparkSession, root: str) -> DataFrame:
    """What became of every decoded row in a full ingest, per data file."""
    store = _store(spark, "ingest")
    ing.ingest_end_to_end(_plan(spark, root), store)
    return store.read_table("row_accounts")


def refresh_ingest(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Ingest again into the folder ``store`` of earlier runs, linking only surveys whose files changed."""
    return ing.refresh(_plan(spark, root), ing.IngestStore(spark, store))


def write_per_survey(spark: SparkSession, root: str) -> DataFrame:
    """The whole partitioned result store after both runs, read back."""
    store = _store(spark, "ingest")
    ing.ingest_end_to_end(_plan(spark, root), store)
    return store.read_results()


def literacy_by_survey(spark: SparkSession, root: str) -> DataFrame:
    """Weighted literate share per survey and sex over the respondents of the final linked table."""
    p = _plan(spark, root)
    return reports.literacy_by_survey(p.t.women_records, p.t.men_records, p.decodable(), p.final_formats())


def literacy_by_residence(spark: SparkSession, root: str) -> DataFrame:
    """Weighted literate share per survey, sex and urban/rural residence, same respondents as above."""
    p = _plan(spark, root)
    return reports.literacy_by_survey(
        p.t.women_records, p.t.men_records, p.decodable(), p.final_formats(), by_residence=True
    )


def literacy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change in the literate share between successive surveys of a country, with standard errors."""
    p = _plan(spark, root)
    surveys = p.resolved_files.where("matched").groupBy(F.col("SurveyId").alias("SURVEY")).agg(
        F.min("ISO3_CountryCode").alias("ISO"), F.min("SurveyYearLabel").alias("label")
    )
    files = reports.final_files(p.decodable(), p.final_formats())
    return reports.literacy_trend(p.t.women_records, p.t.men_records, files, surveys)


def pooled_respondents(spark: SparkSession, root: str) -> DataFrame:
    """Every respondent of the finished surveys with literacy category and household context."""
    p = _plan(spark, root)
    formats = save_table(p.final_formats(), "final-formats")
    return reports.pooled_respondents(
        p.t.household_members, p.t.women_records, p.t.men_records, p.decodable(), formats
    )


def household_literacy(spark: SparkSession, root: str) -> DataFrame:
    """Whether anyone interviewed in a household can read, for each household of the finished surveys."""
    p = _plan(spark, root)
    formats = save_table(p.final_formats(), "final-formats")
    return reports.household_literacy(p.t.household_members, p.t.women_records, p.t.men_records, p.decodable(), formats)


def missing_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """The submitted literacy indicators, worked out for the surveys that nobody has submitted."""
    p = _plan(spark, root)
    files = reports.final_files(p.decodable(), p.final_formats())
    return reports.indicator_values(p.t.women_records, p.t.men_records, files, p.t.submissions.select("indicator"))


# -- exports and streams ------------------------------------------------------------------------

def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue, reconciliation, manifest and codebook written as CSV and read back losslessly."""
    from surveyweave.plans.export import export_and_verify

    p = _plan(spark, root)
    tables = {
        "catalogue": p.catalogue,
        "reconciliation": p.reconciliation,
        "manifest": p.manifest,
        "codebook": p.codebook(),
    }
    return export_and_verify(spark, tables, new_run_dir(spark, "export"))


def stream_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cited-round coverage maintained by a restartable stream over the submissions."""
    from surveyweave.streaming.coverage import run_coverage_stream

    p = _plan(spark, root)
    return run_coverage_stream(spark, f"{root.rstrip('/')}/submissions*.parquet", p.t.country_codes,
                               new_run_dir(spark, "stream-coverage"))


def stream_gap_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Uncited catalogue rounds kept current by a restartable stream over the submissions."""
    from surveyweave.streaming.coverage import run_gap_stream

    p = _plan(spark, root)
    return run_gap_stream(spark, f"{root.rstrip('/')}/submissions*.parquet", p.t.country_codes, p.rounds,
                          p.t.overrides, new_run_dir(spark, "stream-gaps"))


def stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation kept by restartable streams over submissions, published files and links."""
    from surveyweave.streaming.reconciliation import run_reconciliation_streams

    p = _plan(spark, root)
    sources = {name: f"{root.rstrip('/')}/{name}*.parquet" for name in ("submissions", "datasets", "download_links")}
    return run_reconciliation_streams(spark, sources, p.t.country_codes, p.t.publisher_countries,
                                      new_run_dir(spark, "stream-reconciliation"))
