"""Ingest runs: link pending surveys, write one result per survey folder, keep the codebook and
work lists, and retry failed surveys in SAS format.

A store is a folder (on the cluster's shared file system) dedicated to these runs. Nothing in it is
ever overwritten or deleted:

* ``results/write_id=<w>/FolderName=<f>/``   linked person rows of one write, by survey folder
* ``commits/``          one row per folder that a finished write holds rows of: its format, whether a
                        file of it failed, and a fingerprint of the rows of all its files. Readers
                        take a folder's latest commit, so its earlier result stays until a later one
                        has rows
* ``codebook/``, ``file_status/``, ``retry_manifest/``, ``fetch_list/``, ``failed_surveys/``,
  ``row_accounts/``     versioned tables, of which readers take the latest, even an empty one

Folders whose files hold the same rows as at their commit are skipped, so a second run on the same
inputs writes no results and changes nothing that readers see. Files that were re-issued under their old
names are noticed by their rows, and sound Stata files take over from a SAS result again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from surveyweave.constants import LINKED_COLUMNS, SAS, STATA
from surveyweave.operators.codebook import CodebookStore
from surveyweave.operators.link import DEFAULT_HOT_ROWS, link_modules
from surveyweave.plans.survey import SurveyPlan
from surveyweave.sources.versions import VersionedTable

_L, _S = LongType(), StringType()
LINKED_SCHEMA = StructType(
    [StructField(c, _L if c in ("HV001", "HV002", "HVIDX", "HV005", "V005", "MV005") else _S, True) for c in LINKED_COLUMNS]
)
RESULT_SCHEMA = StructType(LINKED_SCHEMA.fields + [StructField("write_id", _S, True)])
COMMIT_SCHEMA = (
    "FolderName string, format string, failed boolean, inputs bigint, run_id string, committed_at bigint, write_id string"
)


class IngestStore:
    """Locations and readers of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.results = f"{self.root}/results"
        self.commits = f"{self.root}/commits"
        self.codebook = CodebookStore(spark, f"{self.root}/codebook")

    def _read_or_empty(self, path: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return self.spark.createDataFrame([], schema)
            raise

    def read_commits(self) -> DataFrame:
        return self._read_or_empty(self.commits, COMMIT_SCHEMA)

    def latest_commits(self) -> DataFrame:
        """One row per folder: its latest commit."""
        columns = [c for c in self.read_commits().columns if c != "FolderName"]
        latest = F.max(F.struct("committed_at", *(c for c in columns if c != "committed_at"))).alias("_l")
        return self.read_commits().groupBy("FolderName").agg(latest).select("FolderName", "_l.*")

    def read_results(self, run_id: str | None = None) -> DataFrame:
        """Rows of each folder's latest commit, or only of the folders that one run committed last."""
        latest = self.latest_commits()
        if run_id is not None:
            latest = latest.where(F.col("run_id") == run_id)
        rows = self._read_or_empty(self.results, RESULT_SCHEMA)
        return rows.join(latest, ["write_id", "FolderName"], "left_semi").select(*LINKED_COLUMNS)

    def read_changes(self, run_id: str) -> DataFrame:
        """Rows of each folder's latest commit, with ``relinked`` true for folders that one run committed last."""
        latest = self.latest_commits().select("write_id", "FolderName", (F.col("run_id") == run_id).alias("relinked"))
        rows = self._read_or_empty(self.results, RESULT_SCHEMA)
        return rows.join(latest, ["write_id", "FolderName"]).select(*LINKED_COLUMNS, "relinked")

    def done_folders(self) -> DataFrame:
        """Folders whose latest result comes from files that could all be read."""
        return self.latest_commits().where(~F.col("failed")).select("FolderName")

    def write_table(self, df: DataFrame, name: str) -> None:
        """Write a new version of work list ``name``."""
        VersionedTable(self.spark, f"{self.root}/{name}").write(df)

    def read_table(self, name: str) -> DataFrame | None:
        """The latest version of work list ``name``, None before the first."""
        return VersionedTable(self.spark, f"{self.root}/{name}").read()


def _unchanged(store: IngestStore, plan: SurveyPlan) -> DataFrame:
    """Latest commits of the folders whose files hold the same rows as then."""
    return store.latest_commits().join(plan.folder_contents, ["FolderName", "inputs"], "left_semi")


def _settled(store: IngestStore, plan: SurveyPlan, fmt: str) -> DataFrame:
    """Folders that a run of ``fmt`` leaves alone: unchanged, and made from that format or, for a Stata
    run, taken over by the SAS fallback."""
    return _unchanged(store, plan).where(F.col("format").isin(fmt, SAS)).select("FolderName")


def finished_folders(store: IngestStore, plan: SurveyPlan) -> DataFrame:
    """Folders that need no further run: unchanged since a result from files that could all be read."""
    return _unchanged(store, plan).where(~F.col("failed")).select("FolderName")


def link_surveys(plan: SurveyPlan, fmt: str, hot_rows: int | None = DEFAULT_HOT_ROWS,
                 skip: DataFrame | None = None) -> DataFrame:
    """Person rows of the folders linked in format ``fmt`` (pending/retried and linkable).

    ``skip`` (column ``FolderName``) removes folders already committed.
    """
    folders = plan.folders_to_link(fmt)
    if skip is not None:
        folders = folders.join(skip, "FolderName", "left_anti")
    rows = plan.read_modules((fmt,)).join(folders, "FolderName", "left_semi")
    return link_modules(rows, hot_rows)


def _write_results(store: IngestStore, linked: DataFrame) -> str:
    """Write linked rows as a new version, one folder per survey; returns the write id.

    Rows are dealt by survey first, so a survey gets few files; large surveys are still split.
    """
    write_id = uuid.uuid4().hex
    linked.select(*LINKED_COLUMNS).hint("rebalance", "FolderName").write.partitionBy("FolderName").parquet(
        f"{store.results}/write_id={write_id}"
    )
    return write_id


def _commit(store: IngestStore, plan: SurveyPlan, fmt: str, run_id: str, write_id: str) -> None:
    """Record the folders that the finished write holds rows of."""
    written = store.spark.read.schema(LINKED_SCHEMA).parquet(f"{store.results}/write_id={write_id}")
    files = plan.status_light.where(F.col("format") == fmt).groupBy("FolderName").agg(F.max(~F.col("ok")).alias("failed"))
    written.select("FolderName").distinct().join(files, "FolderName", "left").join(plan.folder_contents, "FolderName", "left").select(
        "FolderName", F.lit(fmt).alias("format"), F.coalesce("failed", F.lit(False)).alias("failed"), "inputs",
        F.lit(run_id).alias("run_id"), F.lit(time.time_ns()).alias("committed_at"), F.lit(write_id).alias("write_id"),
    ).write.mode("append").parquet(store.commits)


def _run(plan: SurveyPlan, store: IngestStore, fmt: str, run_id: str, hot_rows: int | None) -> None:
    settled = _settled(store, plan, fmt)
    if not plan.folders_to_link(fmt).join(settled, "FolderName", "left_anti").isEmpty():
        _commit(store, plan, fmt, run_id, _write_results(store, link_surveys(plan, fmt, hot_rows, skip=settled)))


def ingest_primary(plan: SurveyPlan, store: IngestStore, hot_rows: int | None = DEFAULT_HOT_ROWS,
                   run_id: str | None = None) -> DataFrame:
    """Stata run: fetch list, file status, linked results per folder, codebook merge, retry list.

    Returns the person rows written by this run (read back from the store, so nothing is recomputed).
    """
    run_id = run_id or uuid.uuid4().hex
    store.write_table(plan.pending_archives, "fetch_list")
    store.write_table(plan.status, "file_status")
    _run(plan, store, STATA, run_id, hot_rows)
    store.codebook.merge(plan.codebook((STATA,)))
    store.write_table(plan.retry, "retry_manifest")
    return store.read_results(run_id)


def _still_failing(plan: SurveyPlan, store: IngestStore, retried: DataFrame) -> DataFrame:
    """Retried folders without a result from SAS files, with how many of those were found and failed."""
    repaired = store.latest_commits().where(F.col("format") == SAS).select("FolderName")
    counts = plan.status_light.where(F.col("format") == SAS).groupBy("FolderName").agg(
        F.count_if(~F.col("ok")).alias("n_failed"), F.count("*").alias("n_files")
    )
    zero = F.lit(0).cast("bigint")
    return retried.join(repaired, "FolderName", "left_anti").join(counts, "FolderName", "left").select(
        "FolderName", F.lit(SAS).alias("format"),
        F.coalesce("n_failed", zero).alias("n_failed"), F.coalesce("n_files", zero).alias("n_files"),
    )


def ingest_fallback(plan: SurveyPlan, store: IngestStore, hot_rows: int | None = DEFAULT_HOT_ROWS,
                    run_id: str | None = None) -> DataFrame:
    """SAS run over the retry list: replaces the partial Stata results of retried folders and then
    reports those that still have none. Does nothing when the retry list is empty."""
    run_id = run_id or uuid.uuid4().hex
    retry = store.read_table("retry_manifest")
    if retry is None or retry.isEmpty():
        return store.spark.createDataFrame([], LINKED_SCHEMA)
    retried = retry.select("FolderName").distinct()
    _run(plan, store, SAS, run_id, hot_rows)
    store.codebook.merge(plan.codebook((SAS,), retried))
    store.write_table(_still_failing(plan, store, retried), "failed_surveys")
    repaired = store.latest_commits().where(F.col("format") == SAS)
    return store.read_results(run_id).join(repaired, "FolderName", "left_semi").select(*LINKED_COLUMNS)


def ingest_end_to_end(plan: SurveyPlan, store: IngestStore, hot_rows: int | None = DEFAULT_HOT_ROWS,
                      run_id: str | None = None) -> DataFrame:
    """Primary then fallback run; the person rows of every folder processed in this run, each
    folder from one format only (the fallback's rows replace a partial Stata result). The accounts of all
    rows read are written with them."""
    run_id = run_id or uuid.uuid4().hex
    ingest_primary(plan, store, hot_rows, run_id)
    ingest_fallback(plan, store, hot_rows, run_id)
    store.write_table(plan.row_accounts(folder_formats(store)), "row_accounts")
    return store.read_results(run_id)


def refresh(plan: SurveyPlan, store: IngestStore, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Run the ingest again and link only the folders whose files changed; returns the whole store's rows,
    with ``relinked`` true for those folders."""
    run_id = uuid.uuid4().hex
    ingest_end_to_end(plan, store, hot_rows, run_id)
    return store.read_changes(run_id)


def folder_formats(store: IngestStore) -> DataFrame:
    """The format each folder's latest committed result came from."""
    return store.latest_commits().select("FolderName", "format")
