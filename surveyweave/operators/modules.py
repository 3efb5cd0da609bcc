"""Decoded module rows: one keyed shape for household, women's and men's rows, value labels and
provenance, and the key-quality and sizing reports built on them.

All steps here are narrow (projections, unions, broadcast lookups of per-file dimensions) except the
reports, which are partially aggregated group-bys, so one hot survey or key never lands whole on
one task before map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import HOUSEHOLD, MEN, MEN_ANSWERS, MODULE_ROW_COLUMNS, WOMEN, WOMEN_ANSWERS
from surveyweave.operators.joins import join_null_safe

KEYED_COLUMNS = (
    "module", "source_file", "HV001", "HV002", "HVIDX", "HHID", "CASEID", "MCASEID", "HV005", "V005", "MV005",
)
LABELLED_COLUMNS = ("module", "source_file", "HV001", "HV002", "HVIDX") + WOMEN_ANSWERS + MEN_ANSWERS
# Variables read as label text when a user picks the columns of linked rows: answers and the member's sex.
LABELLED_VARIABLES = WOMEN_ANSWERS + MEN_ANSWERS + ("HV104",)
READ_COLUMNS = ("SURVEY", "FolderName", "format", "module", "source_file") + MODULE_ROW_COLUMNS

_TYPES = {
    "HV001": "bigint", "HV002": "bigint", "HVIDX": "bigint", "HHID": "string", "CASEID": "string",
    "MCASEID": "string", "HV005": "bigint", "V005": "bigint", "MV005": "bigint",
    **{a: "string" for a in WOMEN_ANSWERS + MEN_ANSWERS},
}

# Source columns of each module table feeding the harmonised shape.
_KEY_SOURCES = {
    HOUSEHOLD: {"HV001": "hv001", "HV002": "hv002", "HVIDX": "hvidx", "HHID": "hhid", "HV005": "hv005"},
    WOMEN: {"HV001": "v001", "HV002": "v002", "HVIDX": "v003", "CASEID": "caseid", "V005": "v005"},
    MEN: {"HV001": "mv001", "HV002": "mv002", "HVIDX": "mv003", "MCASEID": "mcaseid", "MV005": "mv005"},
}
_ANSWER_SOURCES = {
    WOMEN: {"V108": "v108", "V155": "v155", "V156": "v156"},
    MEN: {"MV108": "mv108", "MV155": "mv155", "MV156": "mv156"},
}


def _shape(df: DataFrame, module: str, columns: tuple[str, ...], values: dict[str, object]) -> DataFrame:
    """Project one module table onto ``columns``: mapped values, typed nulls for the rest."""
    exprs = []
    for c in columns:
        if c == "module":
            exprs.append(F.lit(module).alias("module"))
        elif c == "source_file":
            exprs.append(F.col("source_file"))
        elif c in values:
            v = values[c]
            exprs.append((F.col(v) if isinstance(v, str) else v).cast(_TYPES[c]).alias(c))
        else:
            exprs.append(F.lit(None).cast(_TYPES[c]).alias(c))
    return df.select(*exprs)


def harmonize_keys(household: DataFrame, women: DataFrame, men: DataFrame) -> DataFrame:
    """One row per module row with upper-case names and common cluster, household and line keys."""
    parts = [
        _shape(household, HOUSEHOLD, KEYED_COLUMNS, _KEY_SOURCES[HOUSEHOLD]),
        _shape(women, WOMEN, KEYED_COLUMNS, _KEY_SOURCES[WOMEN]),
        _shape(men, MEN, KEYED_COLUMNS, _KEY_SOURCES[MEN]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def answer_label_maps(value_labels: DataFrame, variables: tuple[str, ...] = WOMEN_ANSWERS + MEN_ANSWERS) -> DataFrame:
    """Per source file, one code->label map per variable (``_map_V108`` ...), by default the answers.

    A file's labels are few (tens of codes), so each map is a small, bounded collect; variables are
    matched ignoring case, and repeated (file, var, code) entries keep the least label.
    """
    answers = [a.lower() for a in variables]
    vl = (
        value_labels.withColumn("_var", F.lower("var"))
        .where(F.col("_var").isin(*answers))
        .groupBy("source_file", "_var", "code")
        .agg(F.min("label").alias("label"))
    )
    aggs = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("_var") == a.lower(), F.struct("code", "label")))
        ).alias(f"_map_{a}")
        for a in variables
    ]
    return vl.groupBy(F.col("source_file").alias("_lbl_file")).agg(*aggs)


def _labelled(code: str, answer: str) -> F.Column:
    """Label text of ``code`` in its own file's map, else the code as decimal text; null stays null."""
    return F.coalesce(F.try_element_at(F.col(f"_map_{answer}"), F.col(code)), F.col(code).cast("string"))


def _respondents_labelled(df: DataFrame, module: str, maps: DataFrame) -> DataFrame:
    """Respondent rows of one module with answers replaced by their file's label text."""
    joined = df.join(maps, df["source_file"] == maps["_lbl_file"], "left")
    values: dict[str, object] = dict(_KEY_SOURCES[module])
    for answer, code in _ANSWER_SOURCES[module].items():
        values[answer] = _labelled(code, answer)
    return _shape(joined, module, ("module", "source_file") + MODULE_ROW_COLUMNS, values)


def module_rows(household: DataFrame, women: DataFrame, men: DataFrame, value_labels: DataFrame | None) -> DataFrame:
    """Harmonised module rows with answers labelled: ``module, source_file`` + key, id, weight and answers.

    ``value_labels`` None keeps every answer as code text (the SAS case).
    """
    if value_labels is not None:
        maps = answer_label_maps(value_labels)
        w = _respondents_labelled(women, WOMEN, maps)
        m = _respondents_labelled(men, MEN, maps)
    else:
        w = _shape(women, WOMEN, ("module", "source_file") + MODULE_ROW_COLUMNS,
                   {**_KEY_SOURCES[WOMEN], **{a: F.col(c).cast("string") for a, c in _ANSWER_SOURCES[WOMEN].items()}})
        m = _shape(men, MEN, ("module", "source_file") + MODULE_ROW_COLUMNS,
                   {**_KEY_SOURCES[MEN], **{a: F.col(c).cast("string") for a, c in _ANSWER_SOURCES[MEN].items()}})
    h = _shape(household, HOUSEHOLD, ("module", "source_file") + MODULE_ROW_COLUMNS, _KEY_SOURCES[HOUSEHOLD])
    return h.unionByName(w).unionByName(m)


def apply_value_labels(women: DataFrame, men: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Respondent rows with literacy answers as their own file's label text (codes as text otherwise)."""
    maps = answer_label_maps(value_labels)
    w = _respondents_labelled(women, WOMEN, maps)
    m = _respondents_labelled(men, MEN, maps)
    return w.unionByName(m).select(*LABELLED_COLUMNS)


def read_modules(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Module rows of matched, readable manifest files, stamped with ``SURVEY``, ``FolderName`` and ``format``.

    ``files`` is :func:`surveyweave.operators.files.decodable_files` (one row per file name); rows of
    any other file are dropped here. The file table is saved, so the planner knows its size and
    broadcasts it where it is small; the module rows then never shuffle.
    """
    return stamp_provenance(rows, files).select(*READ_COLUMNS)


def stamp_provenance(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the given files with their file's ``SURVEY``, ``FolderName`` and ``format``."""
    dim = files.select(
        F.col("name").alias("_file"), F.col("SurveyId").alias("SURVEY"), "FolderName", "format",
    )
    return rows.join(dim, rows["source_file"] == dim["_file"], "inner").drop("_file")


def selected_payloads(tables: dict[str, DataFrame], variables: Iterable[str]) -> dict[str, tuple[str, ...]]:
    """The columns of each module among ``variables``, upper-case and in table order.

    Case, order and repetition of ``variables`` don't matter; names that no module has, and the
    person key's own names, are passed over.
    """
    wanted = {v.upper() for v in variables} - {"SOURCE_FILE", "HV001", "HV002", "HVIDX"}
    return {m: tuple(c.upper() for c in df.columns if c.upper() in wanted) for m, df in tables.items()}


def selected_rows(tables: dict[str, DataFrame], value_labels: DataFrame, payloads: dict[str, tuple[str, ...]],
                  labelled: tuple[str, ...] = LABELLED_VARIABLES) -> DataFrame:
    """Module rows with the person key and the columns of ``payloads`` (see ``selected_payloads``).

    ``labelled`` variables hold their own file's label text, or the code as text where it has none.
    """
    texts = tuple(c for payload in payloads.values() for c in payload if c in labelled)
    maps = answer_label_maps(value_labels, texts) if texts else None
    parts = []
    for module, df in tables.items():
        if any(c in texts for c in payloads[module]):
            df = df.join(maps, df["source_file"] == maps["_lbl_file"], "left")
        keys = [F.col(_KEY_SOURCES[module][k]).alias(k) for k in ("HV001", "HV002", "HVIDX")]
        values = [(_labelled(c.lower(), c) if c in texts else F.col(c)).alias(c) for c in payloads[module]]
        parts.append(df.select(F.lit(module).alias("module"), "source_file", *keys, *values))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def module_key_nulls(keyed: DataFrame) -> DataFrame:
    """Per module file with null key parts: such rows and all rows of the file."""
    any_null = F.col("HV001").isNull() | F.col("HV002").isNull() | F.col("HVIDX").isNull()
    return (
        keyed.groupBy("module", "source_file")
        .agg(F.count_if(any_null).alias("n_rows"), F.count(F.lit(1)).alias("n_total"))
        .where(F.col("n_rows") > 0)
    )


def module_key_duplicates(household: DataFrame, women: DataFrame, men: DataFrame) -> DataFrame:
    """Person keys held by two or more rows of one module file, and whether those rows are exact repeats.

    Whole rows travel as hashes only: a group repeats one row when its least and greatest hash agree.
    """
    parts = []
    for df, module in ((household, HOUSEHOLD), (women, WOMEN), (men, MEN)):
        keys = [F.col(_KEY_SOURCES[module][k]).alias(k) for k in ("HV001", "HV002", "HVIDX")]
        # Hashing passes over nulls, so which fields are null is hashed as well.
        row = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
        parts.append(
            df.groupBy("source_file", *keys)
            .agg(F.count("*").alias("n_rows"), (F.min(row) == F.max(row)).alias("exact_repeats"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(module).alias("module"), "source_file", "HV001", "HV002", "HVIDX", "n_rows", "exact_repeats")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _household_keys(read: DataFrame) -> DataFrame:
    return (
        read.where(F.col("module") == HOUSEHOLD)
        .select("SURVEY", "format", "HV001", "HV002", "HVIDX")
        .distinct()
        .withColumn("_hh", F.lit(True))
    )


def respondents_with_household(read: DataFrame) -> DataFrame:
    """Respondent rows with ``_hh`` true when a household row has the same survey, format and key."""
    resp = read.where(F.col("module").isin(WOMEN, MEN))
    return join_null_safe(resp, _household_keys(read), ["SURVEY", "format", "HV001", "HV002", "HVIDX"], "left")


def orphan_respondents(read: DataFrame) -> DataFrame:
    """Women's and men's rows with no household member of the same survey, format and key."""
    respondents = read.where(F.col("module").isin(WOMEN, MEN))
    households = read.where(F.col("module") == HOUSEHOLD)
    key = ["SURVEY", "format", "HV001", "HV002", "HVIDX"]
    return join_null_safe(respondents, households.select(*key), key, "left_anti").select(
        "SURVEY", "format", "module", "source_file", "HV001", "HV002", "HVIDX",
        F.when(F.col("module") == WOMEN, F.col("CASEID")).otherwise(F.col("MCASEID")).alias("respondent_id"),
    )


def respondent_match_rate(read: DataFrame) -> DataFrame:
    """Per survey, format and respondent module: rows, orphans, match share, and household presence."""
    flagged = respondents_with_household(read)
    rates = flagged.groupBy("SURVEY", "format", "module").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_hh").isNull()).alias("n_orphans")
    )
    has_hh = (
        read.where(F.col("module") == HOUSEHOLD).select("SURVEY", "format").distinct()
        .withColumn("has_household", F.lit(True))
    )
    out = join_null_safe(rates, has_hh, ["SURVEY", "format"], "left")
    return out.select(
        "SURVEY", "format", "module", "n_rows", "n_orphans",
        ((F.col("n_rows") - F.col("n_orphans")) / F.col("n_rows")).alias("match_share"),
        F.coalesce(F.col("has_household"), F.lit(False)).alias("has_household"),
    )


def survey_row_counts(read: DataFrame) -> DataFrame:
    """Rows, distinct person keys and files per survey, folder, format and module, and each group's
    share of its module and format. Distinct keys come from a two-level aggregation, so a hot key
    is combined map-side before the shuffle."""
    group = ["SURVEY", "FolderName", "format", "module"]
    per_key = read.groupBy(*group, "HV001", "HV002", "HVIDX").agg(F.count(F.lit(1)).alias("_c"))
    sizes = per_key.groupBy(*group).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    files = read.select(*group, "source_file").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("n_files"))
    out = join_null_safe(sizes, files, group, "left")
    total = F.sum("n_rows").over(_module_window())
    return out.select(
        *group, F.col("n_rows").cast("bigint").alias("n_rows"), "n_keys", "n_files",
        (F.col("n_rows") / total).alias("share"),
    )


def _module_window():
    from pyspark.sql import Window

    return Window.partitionBy("module", "format")


def answer_frequencies(read: DataFrame) -> DataFrame:
    """Frequency of each literacy answer text per survey, format, module and variable (null is a value)."""
    ids = ["SURVEY", "format", "module"]
    w = read.where(F.col("module") == WOMEN).unpivot(ids, list(WOMEN_ANSWERS), "variable", "value")
    m = read.where(F.col("module") == MEN).unpivot(ids, list(MEN_ANSWERS), "variable", "value")
    return w.unionByName(m).groupBy(*ids, "variable", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def approx_persons_per_survey(read: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per survey (HyperLogLog++, relative standard deviation ``rsd``).

    A null key part is a value of its own; repeated rows and the two formats add no persons.
    """
    key = F.struct("HV001", "HV002", "HVIDX")
    return read.groupBy("SURVEY").agg(F.approx_count_distinct(key, rsd).cast("double").alias("persons"))
