"""The publisher's catalogue over time, from its saved responses, and the downloads that it has outdated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyweave.constants import STATA_ARCHIVE_SUFFIX, STATA_DATA_SUFFIX

VERSION_COLUMNS = (
    "SurveyNum", "FileName", "SurveyId", "FileType", "SurveyYearLabel", "DHS_CountryCode", "CountryName",
    "FileSize", "FileDateLastModified",
)
_RECORD = ", ".join(f"{c}: {'bigint' if c in ('SurveyNum', 'FileSize') else 'string'}" for c in VERSION_COLUMNS)
_PAGE = f"Page int, TotalPages int, Data array<struct<{_RECORD}>>, _damaged string"


def read_pages(responses: DataFrame, endpoint: str = "datasets") -> DataFrame:
    """Saved pages of one endpoint, parsed; ``valid`` is false for damaged ones, such as cut-off or HTML pages."""
    page = F.from_json("body", _PAGE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"})
    pages = responses.where(F.col("endpoint") == endpoint).withColumn("_page", page)
    whole = F.col("_page._damaged").isNull()
    for name in ("Page", "TotalPages", "Data"):
        whole = whole & F.col(f"_page.{name}").isNotNull()
    return pages.select(
        "response_id", "saved_at", "body", F.coalesce(whole, F.lit(False)).alias("valid"),
        *(F.col(f"_page.{name}").alias(name) for name in ("Page", "TotalPages", "Data")),
    )


def snapshots(pages: DataFrame) -> DataFrame:
    """One row per time at which pages were saved: ``whole`` if its valid pages are all there and agree on their number."""
    valid = F.col("valid")
    total = F.max(F.when(valid, F.col("TotalPages")))
    agreed = total == F.min(F.when(valid, F.col("TotalPages")))
    held = F.count_distinct(F.when(valid & F.col("Page").between(1, F.col("TotalPages")), F.col("Page")))
    return pages.groupBy("saved_at").agg(
        total.alias("n_pages"), held.alias("n_held"), F.coalesce(agreed & (held == total), F.lit(False)).alias("whole")
    )


def publisher_file_history(pages: DataFrame) -> DataFrame:
    """Each version of each published file, once for every unbroken run of whole snapshots that hold it.

    ``change`` tells how a run began: ``new``, ``returned`` after an absence, or ``changed`` from another
    version. Snapshots are numbered in order of time; there are as many as times of saving.
    """
    counted = snapshots(pages).where("whole").select(
        "saved_at", F.row_number().over(Window.orderBy("saved_at")).alias("_at")
    )
    records = pages.where("valid").join(counted, "saved_at").select("saved_at", "_at", F.inline("Data"))
    versions = records.select(*VERSION_COLUMNS, "saved_at", "_at").withColumn("FileName", F.upper("FileName")).distinct()
    order = Window.partitionBy(*VERSION_COLUMNS).orderBy("_at")
    runs = versions.withColumn("_run", F.col("_at") - F.row_number().over(order)).groupBy(*VERSION_COLUMNS, "_run").agg(
        F.min("saved_at").alias("first_seen"), F.max("saved_at").alias("last_seen"), F.min("_at").alias("_from"), F.max("_at").alias("_to")
    )
    file = ("SurveyNum", "FileName")
    held = versions.select(*(F.col(c).alias(f"_{c}") for c in file), "_at").distinct()
    since = held.groupBy(*(f"_{c}" for c in file)).agg(F.min("_at").alias("_since"))
    before = held.withColumn("_next", F.col("_at") + 1).drop("_at").withColumn("_before", F.lit(True))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in file]
    runs = runs.join(since, same).drop("_SurveyNum", "_FileName").join(before, [*same, F.col("_from") == F.col("_next")], "left")
    latest = counted.agg(F.max("_at").alias("_latest"))
    change = F.when(F.col("_since") == F.col("_from"), "new").when(F.col("_before").isNull(), "returned").otherwise("changed")
    return runs.join(latest, F.col("_to") == F.col("_latest"), "left").select(
        *VERSION_COLUMNS, "first_seen", "last_seen", F.col("_latest").isNotNull().alias("current"), change.alias("change")
    )


def outdated_downloads(history: DataFrame, paths: DataFrame, archives: DataFrame, listing: DataFrame) -> DataFrame:
    """Sound downloads that the publisher has withdrawn, or re-issued since they were fetched.

    ``paths`` are the planned files, ``archives`` the checked archives of the tree. Publisher times are UTC.
    """
    file = F.replace("FileName", F.lit(STATA_ARCHIVE_SUFFIX), F.lit(STATA_DATA_SUFFIX))
    published = history.where("current").groupBy("SurveyId", file.alias("stata_file")).agg(
        F.max(F.try_to_timestamp(F.concat("FileDateLastModified", F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))).alias("reissued_at"),
        F.lit(True).alias("_published"),
    )
    sound = archives.where("ok").select(F.col("path").alias("stata_archive")).distinct()
    fetched = listing.select(F.col("path").alias("stata_archive"), F.col("modified_at").alias("downloaded_at"))
    downloads = paths.groupBy("SurveyId", "stata_file", "stata_archive").agg(F.min("url").alias("url"))
    rows = downloads.join(sound, "stata_archive", "left_semi").join(fetched, "stata_archive").join(
        published, ["SurveyId", "stata_file"], "left"
    )
    reason = F.when(F.col("_published").isNull(), "withdrawn").when(F.col("reissued_at") > F.col("downloaded_at"), "reissued")
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "SurveyId", "stata_file", "stata_archive", "reason", "downloaded_at", "reissued_at", "url"
    )
