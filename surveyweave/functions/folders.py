"""Names and paths in the download tree, derived from catalogue columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyweave.constants import (
    ARCHIVE_AREA, DATA_AREA, MODULE_SUFFIXES, SAS_DATA_SUFFIX, SAS_URL_SUFFIX, STATA_ARCHIVE_SUFFIX,
    STATA_DATA_SUFFIX, STATA_URL_SUFFIX,
)


def survey_folder(iso3: Column, label: Column) -> Column:
    """'<ISO3>_<label>'; null when either part is null (concat, not concat_ws)."""
    return F.concat(iso3, F.lit("_"), label)


def module_folder(folder: Column, file_type: Column, suffixes: dict[str, str] = MODULE_SUFFIXES) -> Column:
    """Survey folder plus the module suffix of the file type; null for any other file type."""
    expr = None
    for ftype, suffix in suffixes.items():
        branch = F.concat(folder, F.lit(suffix))
        expr = F.when(file_type == ftype, branch) if expr is None else expr.when(file_type == ftype, branch)
    return expr


def stata_file_name(archive: Column) -> Column:
    """Data file name inside a Stata archive: every 'DT.ZIP' becomes 'FL.DTA' (case-sensitive, literal)."""
    return F.replace(archive, F.lit(STATA_ARCHIVE_SUFFIX), F.lit(STATA_DATA_SUFFIX))


def sas_file_name(archive: Column) -> Column:
    """Data file name of the SAS variant: the Stata name with every 'FL.DTA' made 'FL.SAS7BDAT'."""
    return F.replace(stata_file_name(archive), F.lit(STATA_DATA_SUFFIX), F.lit(SAS_DATA_SUFFIX))


def data_file_name(archive: Column, fmt: str) -> Column:
    return stata_file_name(archive) if fmt == "stata" else sas_file_name(archive)


def sas_url(url: Column) -> Column:
    """Download link of the SAS variant: every 'DT.zip' becomes 'SD.zip'."""
    return F.replace(url, F.lit(STATA_URL_SUFFIX), F.lit(SAS_URL_SUFFIX))


def archive_path(root: str, folder: Column, subfolder: Column) -> Column:
    """root/Folder/original_downloaded_zipfiles/SubFolder.zip"""
    return F.concat(F.lit(root.rstrip("/") + "/"), folder, F.lit(f"/{ARCHIVE_AREA}/"), subfolder, F.lit(".zip"))


def data_path(root: str, folder: Column, subfolder: Column, file_name: Column) -> Column:
    """root/Folder/SubFolder/microdata/FileName"""
    return F.concat(
        F.lit(root.rstrip("/") + "/"), folder, F.lit("/"), subfolder, F.lit(f"/{DATA_AREA}/"), file_name,
    )
