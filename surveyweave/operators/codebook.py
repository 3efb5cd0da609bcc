"""The codebook: variable and value labels of decoded files, stamped with their survey, and its
incremental, versioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.constants import MODULE_VARIABLES, WHITELIST
from surveyweave.operators.joins import join_null_safe
from surveyweave.sources.versions import VersionedTable

CODEBOOK_COLUMNS = ("var", "label", "survey", "module", "ISO", "year")


def _file_dim(files: DataFrame) -> DataFrame:
    """Decodable files keyed by file name, with provenance columns."""
    return files.select(
        F.col("name").alias("_file"), "format",
        F.col("SurveyId").alias("survey"), F.col("FileType").alias("module"),
        F.col("ISO3_CountryCode").alias("ISO"), F.col("SurveyYearLabel").alias("year"),
    )


def _whitelisted(df: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    return df.where(F.upper(F.col("var")).isin(*[v.upper() for v in variables]))


def codebook(variable_labels: DataFrame, files: DataFrame, variables: tuple[str, ...] = WHITELIST) -> DataFrame:
    """Distinct (var, label, survey, module, ISO, year) of the whitelisted variables of ``files``
    (decodable files); var and label exactly as stored, null labels kept."""
    dim = _file_dim(files)
    vl = _whitelisted(variable_labels, variables)
    return vl.join(dim, vl["source_file"] == dim["_file"], "inner").select(*CODEBOOK_COLUMNS).distinct()


def response_codebook(value_labels: DataFrame, files: DataFrame, variables: tuple[str, ...] = WHITELIST) -> DataFrame:
    """Value labels of whitelisted variables in decodable Stata files, stamped with provenance."""
    dim = _file_dim(files.where(F.col("format") == "stata"))
    vl = _whitelisted(value_labels, variables)
    return vl.join(dim, vl["source_file"] == dim["_file"], "inner").select(
        "survey", "module", "ISO", "year", "source_file", "var", "code", "label"
    )


def codebook_label_conflicts(book: DataFrame) -> DataFrame:
    """Whitelisted variables whose label text differs between files (case and spaces count).

    ``labels`` collects the distinct labels of one variable, a set bounded by label variants.
    """
    return (
        book.where(F.col("label").isNotNull())
        .groupBy(F.upper(F.col("var")).alias("var_upper"))
        .agg(
            F.count_distinct("label").alias("n_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.count_distinct("survey").alias("n_surveys"),
        )
        .where(F.col("n_labels") >= 2)
    )


def file_variables(variable_labels: DataFrame, files: DataFrame, modules: dict[str, tuple[str, ...]] = MODULE_VARIABLES) -> DataFrame:
    """For each decodable file and each whitelisted variable of its module: present, and its spelling."""
    spark = files.sparkSession
    expected = spark.createDataFrame(
        [(module, v) for module, names in modules.items() for v in names], "module string, variable string"
    )
    f = files.select("name", "format", F.col("FileType").alias("module"))
    grid = f.join(expected, "module", "inner")
    spelled = variable_labels.groupBy(
        F.col("source_file").alias("name"), F.lower(F.col("var")).alias("variable")
    ).agg(F.min("var").alias("spelled"))
    out = grid.join(spelled, ["name", "variable"], "left")
    return out.select("name", "format", "module", "variable", F.col("spelled").isNotNull().alias("present"), "spelled")


class CodebookStore:
    """The stored codebook. A merge writes a new version and never the one it reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame | None:
        return self.table.read()

    def merge(self, new_rows: DataFrame) -> DataFrame:
        """Distinct union of the stored rows and ``new_rows``, written as a new version and returned.

        Merging rows already stored writes nothing, so repeated merges are idempotent.
        """
        current = self.read()
        merged = new_rows.select(*CODEBOOK_COLUMNS).distinct()
        if current is not None:
            if join_null_safe(merged, current, list(CODEBOOK_COLUMNS), "left_anti").isEmpty():
                return current
            merged = current.unionByName(merged).distinct()
        self.table.write(merged)
        return self.read()
