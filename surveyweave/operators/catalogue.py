"""The publisher catalogue: published data files joined to their download links and ISO3 codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import HOUSEHOLD, MEN, WOMEN
from surveyweave.functions.links import archive_name, survey_number
from surveyweave.functions.text import blank

CATALOGUE_COLUMNS = (
    "SurveyId", "FileType", "SurveyYearLabel", "ISO3_CountryCode", "DHS_CountryCode", "url", "FileName",
    "CountryName",
)
ROUND_COLUMNS = ("SurveyYearLabel", "DHS_CountryCode", "CountryName", "ISO3_CountryCode")
DATASET_COLUMNS = (
    "SurveyNum", "FileName", "SurveyId", "FileType", "SurveyYearLabel", "DHS_CountryCode", "CountryName",
)


def classify_links(links: DataFrame) -> DataFrame:
    """Non-blank link lines with ``SurveyNum``, ``FileName`` and ``reason`` (null when both parse).

    Blank lines are skipped, neither parsed nor rejected; repeated lines stay repeated.
    """
    url = F.col("url")
    return (
        links.where(~blank(url))
        .select(url, survey_number(url).alias("SurveyNum"), archive_name(url).alias("FileName"))
        .withColumn(
            "reason",
            F.when(F.col("SurveyNum").isNull(), F.lit("no_survey_number"))
            .when(F.col("FileName").isNull(), F.lit("no_file_name")),
        )
    )


def parse_download_links(links: DataFrame) -> DataFrame:
    """Links with a survey number and an archive name: ``url, SurveyNum, FileName``."""
    return classify_links(links).where(F.col("reason").isNull()).select("url", "SurveyNum", "FileName")


def link_rejects(links: DataFrame) -> DataFrame:
    """Quarantine of non-blank links lacking a survey number or archive name: ``url, reason``."""
    return classify_links(links).where(F.col("reason").isNotNull()).select("url", "reason")


def normalize_datasets(datasets: DataFrame) -> DataFrame:
    """Datasets with ``FileName`` upper-cased so it joins the parsed links."""
    return datasets.select(*DATASET_COLUMNS).withColumn("FileName", F.upper("FileName"))


def attach_urls(datasets: DataFrame, parsed_links: DataFrame) -> DataFrame:
    """Published files that have a link, one row per (file, link) pair."""
    return normalize_datasets(datasets).join(
        parsed_links.select("SurveyNum", "FileName", "url"), ["SurveyNum", "FileName"], "inner",
    )


def attach_iso(with_urls: DataFrame, publisher_countries: DataFrame) -> DataFrame:
    """Adds ``ISO3_CountryCode``; rows whose code and name do not both match exactly are lost."""
    countries = publisher_countries.select("DHS_CountryCode", "CountryName", "ISO3_CountryCode")
    return with_urls.join(countries, ["DHS_CountryCode", "CountryName"], "inner").select(
        *with_urls.columns, "ISO3_CountryCode"
    )


def build_catalogue(datasets: DataFrame, links: DataFrame, publisher_countries: DataFrame) -> DataFrame:
    """The catalogue of downloadable files, in the publisher's column order."""
    parsed = parse_download_links(links)
    return attach_iso(attach_urls(datasets, parsed), publisher_countries).select(*CATALOGUE_COLUMNS)


def catalogue_drops(datasets: DataFrame, links: DataFrame, publisher_countries: DataFrame) -> DataFrame:
    """Published files that never reach the catalogue, with ``reason`` 'no_link' or 'country_mismatch'."""
    link_keys = parse_download_links(links).select("SurveyNum", F.col("FileName").alias("_fn")).distinct()
    country_keys = publisher_countries.select("DHS_CountryCode", "CountryName").distinct()
    ds = datasets.select(*DATASET_COLUMNS).withColumn("_fn", F.upper("FileName"))
    no_link = ds.join(link_keys, ["SurveyNum", "_fn"], "left_anti").withColumn("reason", F.lit("no_link"))
    mismatch = (
        ds.join(link_keys, ["SurveyNum", "_fn"], "left_semi")
        .join(country_keys, ["DHS_CountryCode", "CountryName"], "left_anti")
        .withColumn("reason", F.lit("country_mismatch"))
    )
    return no_link.unionByName(mismatch).select(*DATASET_COLUMNS, "reason")


def catalogue_rounds(catalogue: DataFrame) -> DataFrame:
    """Distinct rounds (label, publisher code, name, ISO3) offered; a null ISO3 is a value of its own."""
    return catalogue.select(*ROUND_COLUMNS).distinct()


def survey_file_matrix(catalogue: DataFrame) -> DataFrame:
    """Per survey: which linkable modules the catalogue offers and how many other files it has."""
    ftype = F.col("FileType")
    flags = {
        "has_household": ftype == HOUSEHOLD,
        "has_women": ftype == WOMEN,
        "has_men": ftype == MEN,
    }
    other = ~ftype.isin(HOUSEHOLD, WOMEN, MEN)
    return (
        catalogue.groupBy("SurveyId")
        .agg(
            *[F.bool_or(cond).alias(name) for name, cond in flags.items()],
            F.count_distinct(F.when(other, F.col("FileName"))).alias("n_other"),
        )
        .withColumn(
            "n_modules",
            sum(F.col(name).cast("int") for name in flags).cast("int"),
        )
        .select("SurveyId", *flags, "n_modules", "n_other")
    )
