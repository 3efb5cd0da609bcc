"""Multi-step runs: ingest stores, re-runs, per-folder replacement and restartable streams."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from surveyweave import jobs
from surveyweave.constants import SAS
from surveyweave.operators.link import link_modules
from surveyweave.plans import ingest as ing
from surveyweave.plans.survey import SurveyPlan
from surveyweave.session import new_run_dir
from surveyweave.streaming.coverage import run_coverage_stream, run_gap_stream
from surveyweave.tables import SCHEMAS, SurveyTables
from tests.conftest import data_dir


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_end_to_end_rerun_changes_nothing(spark, small_root):
    plan = SurveyPlan(SurveyTables(spark, small_root))
    store = ing.IngestStore(spark, new_run_dir(spark, "test-ingest"))
    first = _rows(ing.ingest_end_to_end(plan, store))
    results, book = _rows(store.read_results()), _rows(store.codebook.read())
    assert first == results
    writes = store.read_commits().select("write_id").distinct().count()
    # The files have not changed, so nothing is linked again.
    assert ing.ingest_end_to_end(plan, store).isEmpty()
    assert store.read_commits().select("write_id").distinct().count() == writes
    assert _rows(store.read_results()) == results
    assert _rows(store.codebook.read()) == book
    # A plan made now skips every folder with a whole result, and no folder with a partial one.
    actions = {r.FolderName: r.action for r in jobs.resume_ingest(spark, small_root, store.root).collect()}
    partial = {r.FolderName: r.failed for r in store.latest_commits().collect()}
    assert partial and all((actions[f] == "skip") != partial[f] for f in partial.keys() & actions.keys())


def test_folders_keep_their_stata_rows_when_the_retry_has_none(spark, small_root):
    """Readable SAS files without any decoded row must not hide or replace what Stata files gave."""
    tables = SurveyTables(spark, small_root)
    plan = SurveyPlan(tables)
    retried = plan.retry.select("FolderName").distinct()
    plan.module_rows = plan.module_rows.where(~F.lower("source_file").endswith(".sas7bdat"))
    store = ing.IngestStore(spark, new_run_dir(spark, "test-ingest"))
    before = _rows(ing.ingest_primary(plan, store))
    assert ing.ingest_fallback(plan, store).isEmpty()
    assert _rows(store.read_results()) == before
    failing = {r.FolderName for r in store.read_table("failed_surveys").collect()}
    assert failing == {r.FolderName for r in retried.collect()}


def test_an_empty_retry_list_replaces_an_earlier_one(spark, small_root):
    plan = SurveyPlan(SurveyTables(spark, small_root))
    store = ing.IngestStore(spark, new_run_dir(spark, "test-ingest"))
    store.write_table(plan.retry, "retry_manifest")
    assert not store.read_table("retry_manifest").isEmpty()
    store.write_table(plan.retry.limit(0), "retry_manifest")
    assert ing.ingest_fallback(plan, store).isEmpty()
    assert store.read_table("failed_surveys") is None


def test_variables_limit_the_linked_columns(spark, small_root):
    plan = SurveyPlan(SurveyTables(spark, small_root), variables=("hv001", "v155"))
    row = plan.read_modules().agg(F.count("V155"), F.count("V108"), F.count("V005")).first()
    assert row[0] > 0 and row[1] == row[2] == 0


def test_each_folder_comes_from_one_format(spark, small_root):
    plan = SurveyPlan(SurveyTables(spark, small_root))
    store = ing.IngestStore(spark, new_run_dir(spark, "test-ingest"))
    ing.ingest_end_to_end(plan, store)
    formats = ing.folder_formats(store)
    sas_folders = {r.FolderName for r in formats.where(F.col("format") == SAS).collect()}
    retried = {r.FolderName for r in plan.retry.select("FolderName").distinct().collect()}
    assert sas_folders <= retried
    assert formats.count() == formats.select("FolderName").distinct().count()


def test_a_failed_write_stays_invisible(spark, small_root):
    plan = SurveyPlan(SurveyTables(spark, small_root))
    store = ing.IngestStore(spark, new_run_dir(spark, "test-ingest"))
    before = _rows(ing.ingest_primary(plan, store))
    # Rows written without a commit (as after a job that died before committing) are never read.
    ing._write_results(store, ing.link_surveys(plan, SAS))
    assert _rows(store.read_results()) == before


def test_stream_coverage_resumes_from_checkpoint(spark, small_root, tmp_path):
    subs = spark.read.schema(SCHEMAS["submissions"]).parquet(f"{small_root}/submissions.parquet")
    src = str(tmp_path / "incoming")
    work = new_run_dir(spark, "test-stream")
    codes = SurveyTables(spark, small_root).country_codes
    # First half arrives, the job stops; the second half arrives (with its repeats), the job resumes.
    subs.where(F.col("submission_id") % 2 == 0).write.parquet(f"{src}/part=1")
    run_coverage_stream(spark, f"{src}/*", codes, work)
    subs.where(F.col("submission_id") % 2 == 1).write.parquet(f"{src}/part=2")
    resumed = run_coverage_stream(spark, f"{src}/*", codes, work)
    resumed_again = run_coverage_stream(spark, f"{src}/*", codes, work)
    batch = jobs.build_coverage(spark, small_root)
    assert _rows(resumed) == _rows(batch)
    assert _rows(resumed_again) == _rows(batch)


def test_stream_gap_rounds_equal_batch_gaps(spark, small_root, tmp_path):
    subs = spark.read.schema(SCHEMAS["submissions"]).parquet(f"{small_root}/submissions.parquet")
    src = str(tmp_path / "incoming")
    plan = SurveyPlan(SurveyTables(spark, small_root))
    work = new_run_dir(spark, "test-stream")
    for part in range(3):
        subs.where(F.col("submission_id") % 3 == part).write.parquet(f"{src}/part={part}")
        gaps = run_gap_stream(spark, f"{src}/*", plan.t.country_codes, plan.rounds, plan.t.overrides, work)
    assert _rows(gaps) == _rows(plan.gaps)


def test_odd_tables_run(spark):
    root = data_dir("sf0.001").replace("sf0.001", "odd")
    for name in ("build_manifest", "read_modules", "link_modules", "validate_submissions", "module_key_duplicates"):
        assert not getattr(jobs, name)(spark, root).isEmpty(), name


def test_export_tables_round_trip(spark):
    report = jobs.export_tables_csv(spark, data_dir("sf0.01")).collect()
    assert {r.table for r in report} == {"catalogue", "reconciliation", "manifest", "codebook"}
    assert all(r.equal and r.n_written == r.n_read for r in report)


def test_changed_files_are_linked_again(spark, small_root):
    """Hand-made archive of two surveys with one household and one women's file each (all values made up)."""
    tables = SurveyTables(spark, small_root)
    listing, datasets, links = [], [], []
    for n, code in ((901, "XA"), (902, "XB")):
        for module, kind, suffix in (("HM", "Household Member Recode", "_hhm"), ("IW", "Individual Recode", "_wo")):
            stem = f"{code}{module}{n}"
            folder = f"X{code}_2010"
            datasets.append((n, f"{stem}DT.ZIP", f"{code}2010", kind, "2010", code, code))
            links.append((f"https://dl.example.net/get?Filename={stem}DT.zip&surv_id={n}",))
            for root, end, head in (("stata", "DTA", b"<stata_dta>"), ("sas", "SAS7BDAT", bytes(12) + b"\xc2\xea\x81\x60")):
                damaged = code == "XB" and module == "IW" and root == "stata"
                path = f"/data/{root}_files/{folder}/{folder}{suffix}/microdata/{stem}FL.{end}"
                listing.append((path, 10, None, b"broken" if damaged else head))

    def archive(women, damaged=True):
        t = SurveyTables(spark, small_root)
        sound = [(p, n, at, b"<stata_dta>" if h == b"broken" and not damaged else h) for p, n, at, h in listing]
        blank = dict.fromkeys(SCHEMAS["household_members"].names)
        members = [{**blank, "source_file": f"{c}HM{n}FL.{end}", "hhid": "1", "hv001": 1, "hv002": 1, "hvidx": 1}
                   for c, n in (("XA", 901), ("XB", 902)) for end in ("DTA", "SAS7BDAT")]
        blank = dict.fromkeys(SCHEMAS["women_records"].names)
        asked = [{**blank, "source_file": f, "caseid": "1", "v001": 1, "v002": 1, "v003": 1, "v005": w} for f, w in women]
        rows = {
            "file_listing": sound, "datasets": datasets, "download_links": links, "household_members": members, "women_records": asked,
            "publisher_countries": [("XA", "XA", "XXA"), ("XB", "XB", "XXB")], "submissions": [], "overrides": [], "men_records": [],
            "value_labels": [],
        }
        for name, values in rows.items():
            t.override(name, spark.createDataFrame(values, SCHEMAS[name]))
        return SurveyPlan(t)

    store = ing.IngestStore(spark, new_run_dir(spark, "test-refresh"))
    state = lambda df: sorted((r.FolderName, r.V005, r.relinked) for r in df.collect())
    first = [("XAIW901FL.DTA", 5), ("XAIW901FL.DTA", 6), ("XBIW902FL.SAS7BDAT", 7)]
    assert state(ing.refresh(archive(first), store)) == [("XXA_2010", 5, True), ("XXA_2010", 6, True), ("XXB_2010", 7, True)]
    # The order of rows is no change.
    assert {r for *_, r in state(ing.refresh(archive(first[1::-1] + first[2:]), store))} == {False}
    # Other weights under the same name, and one row more often, are.
    assert state(ing.refresh(archive([first[0], *first]), store)) == [
        ("XXA_2010", 5, True), ("XXA_2010", 5, True), ("XXA_2010", 6, True), ("XXB_2010", 7, False)]
    # A sound Stata file takes over from the SAS result.
    last = [*first, ("XBIW902FL.DTA", 8)]
    assert state(ing.refresh(archive(last, damaged=False), store)) == [
        ("XXA_2010", 5, True), ("XXA_2010", 6, True), ("XXB_2010", 8, True)]
    assert {r.FolderName: r.format for r in ing.folder_formats(store).collect()} == {"XXA_2010": "stata", "XXB_2010": "stata"}
    assert store.read_table("retry_manifest").isEmpty()


def test_hot_keys_are_split_without_any_chosen_variable(spark):
    rows = [("S", "F", m, 1, 1, 1, k) for m in ("Household Member Recode", "Individual Recode") for k in range(3)]
    frame = spark.createDataFrame(rows, "SURVEY string, FolderName string, module string, HV001 long, HV002 long, HVIDX long, V012 int")
    payloads = {"Household Member Recode": (), "Individual Recode": ("V012",), "Men's Recode": ()}
    for hot_rows in (2, None):
        linked = link_modules(frame, hot_rows, payloads, ("SURVEY", "HV001", "V012"))
        assert _rows(linked) == Counter({("S", 1, k): 3 for k in range(3)})
