"""The download tree: listing, classification, signature checks, file-to-manifest resolution and
the work lists of a resumable ingest."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import (
    ARCHIVE_AREA, DATA_AREA, DOC_AREA, HTML_PREFIXES, SAS, SAS_SIGNATURE_HEX, STATA, STATA_SIGNATURE_HEX,
    ZIP_SIGNATURE_HEX,
)
from surveyweave.functions.folders import data_file_name, sas_file_name, sas_url
from surveyweave.functions.text import base_name, starts_with_hex


@dataclass(frozen=True)
class TreeLayout:
    """Roots of the download tree and of earlier results."""

    stata_root: str = "/data/stata_files"
    sas_root: str = "/data/sas_files"
    result_root: str = "/data/result_csv"

    def root_of(self, fmt: str) -> str:
        return self.stata_root if fmt == STATA else self.sas_root

    def result_path(self, folder):
        return F.concat(F.lit(self.result_root.rstrip("/") + "/"), folder, F.lit(".csv"))


DEFAULT_LAYOUT = TreeLayout()

STATUS_COLUMNS = ("path", "root", "FolderName", "SubFolderName", "name", "format", "ok", "n_rows", "error")
RESOLVED_COLUMNS = (
    "path", "name", "format", "ok", "matched", "SurveyId", "FileType", "SurveyYearLabel", "ISO3_CountryCode",
    "FolderName",
)


def list_survey_files(listing: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Files under the Stata and SAS roots with survey folder, module folder, area and base name.

    Keeps ``length`` and ``head`` so later checks need no second pass over the listing.
    """
    stata = layout.stata_root.rstrip("/") + "/"
    sas = layout.sas_root.rstrip("/") + "/"
    path = F.col("path")
    root = F.when(path.startswith(stata), F.lit(STATA)).when(path.startswith(sas), F.lit(SAS))
    prefix_len = F.when(root == STATA, F.lit(len(stata))).otherwise(F.lit(len(sas)))
    segs = F.split(F.substring(path, prefix_len + 1, 1 << 30), "/", -1)
    n = F.size(segs)
    area = (
        F.when(F.get(segs, 1) == ARCHIVE_AREA, F.lit("archive"))
        .when((n == 4) & F.get(segs, 2).isin(DATA_AREA, DOC_AREA), F.get(segs, 2))
        .otherwise(F.lit("other"))
    )
    return (
        listing.select("path", "length", "head")
        .withColumn("root", root)
        .where(F.col("root").isNotNull())
        .withColumn("_segs", segs)
        .where(F.size("_segs") >= 2)
        .withColumn("area", area)
        .select(
            "path", "root",
            F.get("_segs", 0).alias("FolderName"),
            F.when(F.col("area").isin(DATA_AREA, DOC_AREA), F.get("_segs", 1)).alias("SubFolderName"),
            "area",
            F.element_at("_segs", -1).alias("name"),
            "length", "head",
        )
    )


def classify_files(listing: DataFrame) -> DataFrame:
    """Documentation or microdata by name, and the reader the name calls for (case ignored)."""
    name = base_name(F.col("path"))
    n = F.lower(name)
    kind = F.when(n.endswith("doc") | n.endswith("pdf"), "documentation").otherwise("microdata")
    fmt = (
        F.when(n.endswith(".dta"), F.lit(STATA))
        .when(n.endswith(".sas7bdat"), F.lit(SAS))
        .when(n.endswith("zip"), F.lit("archive"))
    )
    return listing.select("path", name.alias("name"), kind.alias("kind"), fmt.alias("format"))


def archive_validation(files: DataFrame) -> DataFrame:
    """Archives with ``ok`` (ZIP signature) and ``reason`` ('html_page', 'not_zip' or null).

    ``files`` is the output of :func:`list_survey_files`. Saved sign-in pages are quarantined here
    instead of being counted as downloaded.
    """
    head_text = F.lower(F.decode(F.col("head"), "ISO-8859-1"))
    is_html = None
    for prefix in HTML_PREFIXES:
        cond = head_text.startswith(prefix)
        is_html = cond if is_html is None else is_html | cond
    ok = F.coalesce(starts_with_hex(F.col("head"), ZIP_SIGNATURE_HEX), F.lit(False))
    reason = F.when(ok, F.lit(None).cast("string")).when(is_html, "html_page").otherwise("not_zip")
    return files.where(F.col("area") == "archive").select(
        "path", "root", "FolderName", "name", "length", "head", ok.alias("ok"), reason.alias("reason"),
    )


def rows_per_source_file(*module_tables: DataFrame) -> DataFrame:
    """Decoded rows per ``source_file`` over module tables (only that column is scanned)."""
    union = None
    for t in module_tables:
        part = t.select("source_file")
        union = part if union is None else union.unionByName(part)
    return union.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))


def file_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table name ``module`` and ``source_file``: the number of rows and a fingerprint ``content`` of them.

    Row hashes are added up in two halves, so tasks can sum their own rows in any order, and a repeated
    row counts each time.
    """
    parts = []
    for name, t in tables.items():
        # Hashing passes over nulls, so which fields are null is hashed as well.
        row = F.xxhash64(*t.columns, *(F.col(c).isNull() for c in t.columns))
        parts.append(t.select(F.lit(name).alias("module"), "source_file", row.alias("_row")))
    low, high = F.sum(F.col("_row").bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned("_row", 32))
    return reduce(DataFrame.unionByName, parts).groupBy("module", "source_file").agg(
        F.count("*").alias("n_rows"), F.xxhash64(low, high).alias("content")
    )


def folder_contents(resolved: DataFrame, contents: DataFrame) -> DataFrame:
    """Per manifest folder, a fingerprint ``inputs`` of its data files: which there are, sound or not, and their rows."""
    files = resolved.where("matched").join(contents, F.col("name") == contents["source_file"], "left")
    one = F.xxhash64("path", "ok", F.coalesce("module", F.lit("")), F.coalesce("content", F.lit(0).cast("long")))
    return files.groupBy("FolderName").agg(F.xxhash64(F.sort_array(F.collect_list(one))).alias("inputs"))


def row_accounts(contents: DataFrame, resolved: DataFrame, pending: DataFrame, folder_formats: DataFrame) -> DataFrame:
    """Per module file: its rows, how many reached the linked results, and why the others didn't.

    ``contents`` as from :func:`file_contents`; ``folder_formats`` has the format that each linked
    folder's rows came from. Rows read are counted, not the products of repeated keys.
    """
    matched = resolved.where("matched").groupBy(F.col("name").alias("source_file")).agg(
        F.min("FolderName").alias("FolderName"), F.max("ok").alias("_ok"), F.min("format").alias("_format")
    )
    waiting = pending.select("FolderName", F.lit(True).alias("_pending")).distinct()
    rows = contents.join(matched, "source_file", "left").join(waiting, "FolderName", "left").join(
        folder_formats.select("FolderName", F.col("format").alias("_linked")), "FolderName", "left"
    )
    reason = (
        F.when(F.col("_ok").isNull(), "unknown_file").when(~F.col("_ok"), "unreadable")
        .when(F.col("_pending").isNull(), "done_before").when(F.col("_linked").isNull(), "not_linked")
        .when(F.col("_linked") != F.col("_format"), "other_format")
    )
    return rows.select(
        "module", "source_file", "FolderName", F.col("n_rows").alias("n_read"),
        F.when(reason.isNull(), F.col("n_rows")).otherwise(0).cast("long").alias("n_linked"), reason.alias("reason"),
    )


def checked_data_files(files: DataFrame) -> DataFrame:
    """Stata and SAS files in the modules' microdata folders, with ``format``, ``ok`` (its signature) and ``error``."""
    n = F.lower(F.col("name"))
    fmt = F.when(n.endswith(".dta"), F.lit(STATA)).when(n.endswith(".sas7bdat"), F.lit(SAS))
    data = files.where(F.col("area") == DATA_AREA).withColumn("format", fmt).where(F.col("format").isNotNull())
    signed = F.when(
        F.col("format") == STATA, starts_with_hex(F.col("head"), STATA_SIGNATURE_HEX)
    ).otherwise(starts_with_hex(F.col("head"), SAS_SIGNATURE_HEX))
    data = data.withColumn("ok", F.coalesce(signed, F.lit(False)))
    return data.withColumn("error", F.when(~F.col("ok"), F.lit("bad_signature")))


def check_tree(files: DataFrame) -> DataFrame:
    """Every archive and data file of a listed tree, sound or not, and why not."""
    columns = ("path", "root", "FolderName", "SubFolderName", "area", "name", "length", "ok", "reason")
    archives = archive_validation(files).withColumns({"SubFolderName": F.lit(None).cast("string"), "area": F.lit("archive")})
    data = checked_data_files(files).withColumn("reason", F.col("error"))
    return archives.select(*columns).unionByName(data.select(*columns))


def file_status(files: DataFrame, row_counts: DataFrame | None = None) -> DataFrame:
    """One status row per data file in a module's microdata folder, readable or not.

    ``ok`` checks the format's signature; ``n_rows`` counts its decoded rows when ok (null when
    ``row_counts`` is not given, which spares a scan of the module tables).
    """
    data = checked_data_files(files)
    if row_counts is None:
        joined = data.withColumn("_n", F.lit(None).cast("bigint"))
    else:
        counts = row_counts.select(F.col("source_file").alias("_src"), "_n")
        joined = data.join(counts, data["name"] == counts["_src"], "left")
    return joined.select(
        "path", "root", "FolderName", "SubFolderName", "name", "format", "ok",
        F.when(F.col("ok") & F.lit(row_counts is not None), F.coalesce(F.col("_n"), F.lit(0)))
        .cast("bigint").alias("n_rows"),
        "error",
    )


def manifest_file_keys(manifest: DataFrame) -> DataFrame:
    """For each format and expected data file name, the manifest entry chosen for it: least
    SurveyId, then least FolderName."""
    parts = []
    for fmt in (STATA, SAS):
        parts.append(
            manifest.select(
                F.lit(fmt).alias("_fmt"),
                data_file_name(F.col("FileName"), fmt).alias("_data_name"),
                F.struct("SurveyId", "FolderName", "FileType", "SurveyYearLabel", "ISO3_CountryCode").alias("_m"),
            )
        )
    both = parts[0].unionByName(parts[1])
    return both.groupBy("_fmt", "_data_name").agg(F.min("_m").alias("_m"))


def resolve_files(status: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each data file's manifest entry by upper-cased name; unmatched files are kept with ``matched`` false."""
    keys = manifest_file_keys(manifest)
    joined = status.join(
        keys, (status["format"] == keys["_fmt"]) & (F.upper(status["name"]) == keys["_data_name"]), "left"
    )
    return joined.select(
        "path", "name", "format", "ok",
        F.col("_m").isNotNull().alias("matched"),
        F.col("_m.SurveyId").alias("SurveyId"),
        F.col("_m.FileType").alias("FileType"),
        F.col("_m.SurveyYearLabel").alias("SurveyYearLabel"),
        F.col("_m.ISO3_CountryCode").alias("ISO3_CountryCode"),
        F.col("_m.FolderName").alias("FolderName"),
    )


def decodable_files(resolved: DataFrame, formats: tuple[str, ...] = (STATA, SAS)) -> DataFrame:
    """Matched, readable files of the given formats, one row per file name (least path wins)."""
    picked = resolved.where(F.col("matched") & F.col("ok") & F.col("format").isin(*formats))
    return picked.groupBy("name").agg(
        F.min(F.struct("path", "format", "SurveyId", "FileType", "SurveyYearLabel", "ISO3_CountryCode", "FolderName")).alias("_f")
    ).select("name", "_f.*")


def earlier_results(listing: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Paths of results written by earlier runs (``<result_root>/<FolderName>.csv``)."""
    prefix = layout.result_root.rstrip("/") + "/"
    return listing.where(F.col("path").startswith(prefix)).select("path").distinct()


def pending_surveys(files: DataFrame, status: DataFrame, listing: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Survey folders of the Stata tree without an earlier result, with their Stata file counts."""
    folders = files.where(F.col("root") == STATA).select("FolderName").distinct()
    done = earlier_results(listing, layout)
    pending = folders.join(done, layout.result_path(folders["FolderName"]) == done["path"], "left_anti")
    counts = status.where(F.col("format") == STATA).groupBy("FolderName").agg(
        F.count(F.lit(1)).alias("n_data_files"), F.count_if(F.col("ok")).alias("n_readable")
    )
    return pending.join(counts, "FolderName", "left").select(
        "FolderName",
        F.coalesce(F.col("n_data_files"), F.lit(0)).cast("bigint").alias("n_data_files"),
        F.coalesce(F.col("n_readable"), F.lit(0)).cast("bigint").alias("n_readable"),
    )


def pending_archives(paths: DataFrame, listing: DataFrame, archives: DataFrame,
                     layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Manifest files whose Stata archive is missing from the tree or not a valid archive."""
    stata = layout.stata_root.rstrip("/") + "/"
    present = (
        listing.where(F.col("path").startswith(stata))
        .select(base_name(F.col("path")).alias("name")).distinct()
        .withColumn("_exists", F.lit(True))
    )
    good = archives.where((F.col("root") == STATA) & F.col("ok")).select("name").distinct().withColumn("_good", F.lit(True))
    arch = paths.withColumn("_arch", F.concat(F.col("SubFolderName"), F.lit(".zip")))
    joined = (
        arch.join(present, arch["_arch"] == present["name"], "left").drop("name")
        .join(good, arch["_arch"] == good["name"], "left").drop("name")
    )
    reason = F.when(F.col("_exists").isNull(), "missing").when(F.col("_good").isNull(), "bad_archive")
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "SurveyId", "FolderName", "SubFolderName", "url", "stata_archive", "reason"
    )


def resume_plan(manifest: DataFrame, pending: DataFrame, listing: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT,
                done_folders: DataFrame | None = None) -> DataFrame:
    """Per manifest folder: 'skip' (result committed), 'fetch' (archive pending) or 'process'.

    ``done_folders`` (column ``FolderName``) adds folders committed by this library's own runs.
    """
    m = manifest.where(F.col("SubFolderName").isNotNull())
    folders = m.groupBy("FolderName").agg(F.count_distinct("SubFolderName").alias("n_files"))
    done = earlier_results(listing, layout).withColumn("_done", F.lit(True))
    flagged = folders.join(done, layout.result_path(folders["FolderName"]) == done["path"], "left").drop("path")
    if done_folders is not None:
        own = done_folders.select("FolderName").distinct().withColumn("_own", F.lit(True))
        flagged = flagged.join(own, "FolderName", "left").withColumn(
            "_done", F.coalesce(F.col("_done"), F.col("_own"))
        )
    fetch = pending.select("FolderName").distinct().withColumn("_fetch", F.lit(True))
    flagged = flagged.join(fetch, "FolderName", "left")
    action = F.when(F.col("_done"), "skip").when(F.col("_fetch"), "fetch").otherwise("process")
    return flagged.select("FolderName", action.alias("action"), "n_files")


def retry_manifest(status: DataFrame, pending: DataFrame, manifest: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """SAS retry list: every manifest file of a pending folder in which a Stata file failed."""
    failed = (
        status.where((F.col("format") == STATA) & ~F.col("ok")).select("FolderName").distinct()
        .join(pending.select("FolderName"), "FolderName", "left_semi")
    )
    sas_name = sas_file_name(F.col("FileName"))
    path = F.concat(
        F.lit(layout.sas_root.rstrip("/") + "/"), F.col("FolderName"), F.lit("/"), F.col("SubFolderName"),
        F.lit(f"/{DATA_AREA}/"), sas_name,
    )
    return manifest.join(failed, "FolderName", "left_semi").select(
        "SurveyId", "FileType", "FolderName", "SubFolderName",
        sas_name.alias("FileName"), sas_url(F.col("url")).alias("url"), path.alias("path"),
    )


def failed_surveys(status: DataFrame) -> DataFrame:
    """Unreadable data files per folder and format: one row per folder, not per failure."""
    return (
        status.groupBy("FolderName", "format")
        .agg(F.count_if(~F.col("ok")).alias("n_failed"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_failed") > 0)
    )


def linkable_surveys(status: DataFrame) -> DataFrame:
    """Folders with at least two readable files in a format: the gate for linking (files, not modules)."""
    return (
        status.groupBy("FolderName", "format")
        .agg(F.count_if(F.col("ok")).alias("n_readable"), F.count_if(~F.col("ok")).alias("n_failed"))
        .where(F.col("n_readable") >= 2)
    )


def survey_inventory(manifest: DataFrame, archives: DataFrame, status: DataFrame, listing: DataFrame,
                     plan: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One status line per manifest folder: expected files, good archives, readable files per
    format, failures, earlier result and the resumed run's action."""
    m = manifest.where(F.col("SubFolderName").isNotNull())
    folders = m.groupBy("FolderName").agg(F.count_distinct("SubFolderName").alias("n_expected"))
    arch = archives.where((F.col("root") == STATA) & F.col("ok")).groupBy("FolderName").agg(
        F.count(F.lit(1)).alias("n_archives_ok")
    )
    st = status.groupBy("FolderName").agg(
        F.count_if(F.col("ok") & (F.col("format") == STATA)).alias("n_stata_ok"),
        F.count_if(F.col("ok") & (F.col("format") == SAS)).alias("n_sas_ok"),
        F.count_if(~F.col("ok") & (F.col("format") == STATA)).alias("n_stata_failed"),
    )
    done = earlier_results(listing, layout).withColumn("_done", F.lit(True))
    out = (
        folders.join(arch, "FolderName", "left")
        .join(st, "FolderName", "left")
        .join(done, layout.result_path(folders["FolderName"]) == done["path"], "left")
        .join(plan.select("FolderName", "action"), "FolderName", "left")
    )
    zero = F.lit(0)
    return out.select(
        "FolderName", "n_expected",
        F.coalesce(F.col("n_archives_ok"), zero).cast("bigint").alias("n_archives_ok"),
        F.coalesce(F.col("n_stata_ok"), zero).cast("bigint").alias("n_stata_ok"),
        F.coalesce(F.col("n_sas_ok"), zero).cast("bigint").alias("n_sas_ok"),
        F.coalesce(F.col("n_stata_failed"), zero).cast("bigint").alias("n_stata_failed"),
        F.coalesce(F.col("_done"), F.lit(False)).alias("has_earlier_result"),
        "action",
    )
