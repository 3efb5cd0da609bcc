"""The whole reconciliation and ingest plan over one folder of tables, as lazily built DataFrames.

Each property is one named step; steps reuse each other, so a query that needs the manifest and
the file status builds one plan in which Catalyst can share identical sub-plans. The manifest and
the file dimension that big module tables are joined against are computed once and saved to the
session's shared scratch folder, so the planner knows their size and picks the join by it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import (
    ANSWERS, COUNTRY_ALIASES, FORMATS, HOUSEHOLD, MEN, SAS, STATA, WEIGHTS, WHITELIST, WOMEN,
)
from surveyweave.operators import catalogue as cat
from surveyweave.operators import codebook as cb
from surveyweave.operators import coverage as cov
from surveyweave.operators import files as fl
from surveyweave.operators import modules as mod
from surveyweave.operators import reconcile as rec
from surveyweave.operators.joins import save_table
from surveyweave.tables import SurveyTables


LABELS = "value labels"


class SurveyPlan:
    """Named steps of the pipeline over ``tables``.

    ``use_overrides`` False plans as if no hand override existed (the first, unedited run).
    """

    def __init__(
        self,
        tables: SurveyTables,
        layout: fl.TreeLayout = fl.DEFAULT_LAYOUT,
        aliases: dict[str, str] = COUNTRY_ALIASES,
        variables: tuple[str, ...] = WHITELIST,
        use_overrides: bool = True,
    ):
        self.t = tables
        self.spark = tables.spark
        self.layout = layout
        self.aliases = aliases
        self.variables = variables
        self.use_overrides = use_overrides

    # -- catalogue ---------------------------------------------------------------------------
    @cached_property
    def catalogue(self) -> DataFrame:
        return cat.build_catalogue(self.t.datasets, self.t.download_links, self.t.publisher_countries)

    @cached_property
    def rounds(self) -> DataFrame:
        return cat.catalogue_rounds(self.catalogue)

    # -- coverage ----------------------------------------------------------------------------
    @cached_property
    def resolved_citations(self) -> DataFrame:
        return cov.resolved_citations(self.t.submissions, self.t.country_codes, self.aliases)

    @cached_property
    def coverage(self) -> DataFrame:
        return cov.build_coverage(self.resolved_citations)

    # -- reconciliation ----------------------------------------------------------------------
    @property
    def overrides(self) -> DataFrame | None:
        return self.t.overrides if self.use_overrides else None

    @cached_property
    def reconciliation(self) -> DataFrame:
        return rec.build_reconciliation(self.coverage, self.rounds)

    @cached_property
    def overridden(self) -> DataFrame:
        return rec.reconcile(self.coverage, self.rounds, self.overrides)

    @cached_property
    def gaps(self) -> DataFrame:
        return rec.coverage_gaps(self.coverage, self.rounds, self.overrides)

    @cached_property
    def manifest(self) -> DataFrame:
        """The manifest, saved once: many steps (file resolution, work lists, paths) read it."""
        return save_table(rec.build_manifest(self.gaps, self.catalogue), "manifest")

    @cached_property
    def paths(self) -> DataFrame:
        return rec.manifest_paths(self.manifest, self.layout.stata_root, self.layout.sas_root)

    # -- download tree -----------------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return fl.list_survey_files(self.t.file_listing, self.layout)

    @cached_property
    def archives(self) -> DataFrame:
        return fl.archive_validation(self.files)

    @cached_property
    def pending_archives(self) -> DataFrame:
        return fl.pending_archives(self.paths, self.t.file_listing, self.archives, self.layout)

    @cached_property
    def status_light(self) -> DataFrame:
        """File status without row counts (no scan of module tables)."""
        return fl.file_status(self.files, None)

    @cached_property
    def status(self) -> DataFrame:
        counts = fl.rows_per_source_file(self.t.household_members, self.t.women_records, self.t.men_records)
        return fl.file_status(self.files, counts)

    @cached_property
    def file_contents(self) -> DataFrame:
        """Row counts and fingerprints of the data files, saved once: the tables are scanned for them."""
        tables = {HOUSEHOLD: self.t.household_members, WOMEN: self.t.women_records, MEN: self.t.men_records}
        return save_table(fl.file_contents({**tables, LABELS: self.t.value_labels}), "file-contents")

    @cached_property
    def folder_contents(self) -> DataFrame:
        """Fingerprints of each survey folder's files; an ingest compares them several times."""
        return save_table(fl.folder_contents(self.resolved_files, self.file_contents), "folder-contents")

    def row_accounts(self, folder_formats: DataFrame) -> DataFrame:
        """What became of every decoded row, given the format that each linked folder's rows came from."""
        contents = self.file_contents.where(F.col("module") != LABELS)
        return fl.row_accounts(contents, self.resolved_files, self.pending_surveys, folder_formats)

    @cached_property
    def resolved_files(self) -> DataFrame:
        return fl.resolve_files(self.status_light, self.manifest)

    def decodable(self, formats: tuple[str, ...] = FORMATS) -> DataFrame:
        """Matched, readable files of ``formats``, computed once."""
        return self._decodable_all.where(F.col("format").isin(*formats))

    @cached_property
    def _decodable_all(self) -> DataFrame:
        return save_table(fl.decodable_files(self.resolved_files, FORMATS), "decodable-files")

    @cached_property
    def pending_surveys(self) -> DataFrame:
        return fl.pending_surveys(self.files, self.status_light, self.t.file_listing, self.layout)

    @cached_property
    def retry(self) -> DataFrame:
        return fl.retry_manifest(self.status_light, self.pending_surveys, self.manifest, self.layout)

    @cached_property
    def linkable(self) -> DataFrame:
        return fl.linkable_surveys(self.status_light)

    # -- module rows -------------------------------------------------------------------------
    @cached_property
    def module_rows(self) -> DataFrame:
        return mod.module_rows(
            self.t.household_members, self.t.women_records, self.t.men_records, self.t.value_labels
        )

    def read_modules(self, formats: tuple[str, ...] = FORMATS) -> DataFrame:
        """Module rows of ``formats``; weights and answers not among ``variables`` are null."""
        rows = mod.read_modules(self.module_rows, self.decodable(formats))
        chosen = {v.upper() for v in self.variables}
        left_out = [c for c in (*WEIGHTS, *ANSWERS) if c not in chosen]
        return rows.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in left_out}) if left_out else rows

    def codebook(self, formats: tuple[str, ...] = FORMATS, folders: DataFrame | None = None) -> DataFrame:
        """Codebook rows of the readable files of ``formats``, of all ``folders`` or the given ones."""
        files = self.decodable(formats)
        files = files if folders is None else files.join(folders, "FolderName", "left_semi")
        return cb.codebook(self.t.variable_labels, files, self.variables)

    def final_formats(self) -> DataFrame:
        """``FolderName`` and the ``format`` that a full ingest takes its rows from: SAS for retried
        folders that have SAS rows, else Stata."""
        counts = fl.rows_per_source_file(self.t.household_members, self.t.women_records, self.t.men_records)
        filled = self.decodable().join(counts, F.col("name") == F.col("source_file"), "left_semi")
        parts = [
            self.folders_to_link(fmt).join(filled.where(F.col("format") == fmt), "FolderName", "left_semi")
            .withColumn("format", F.lit(fmt))
            for fmt in (STATA, SAS)
        ]
        # 'sas' sorts before 'stata'.
        return parts[0].unionByName(parts[1]).groupBy("FolderName").agg(F.min("format").alias("format"))

    def linkable_folders(self, fmt: str) -> DataFrame:
        return self.linkable.where(F.col("format") == fmt).select("FolderName").distinct()

    def folders_to_link(self, fmt: str) -> DataFrame:
        """Folders whose rows of ``fmt`` are linked in this run: pending (Stata) or retried (SAS),
        and linkable in that format."""
        if fmt == STATA:
            wanted = self.pending_surveys.select("FolderName")
        elif fmt == SAS:
            wanted = self.retry.select("FolderName").distinct()
        else:
            raise ValueError(fmt)
        return wanted.join(self.linkable_folders(fmt), "FolderName", "left_semi").distinct()
