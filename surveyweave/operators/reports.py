"""Analytical reports on the linked survey data, and the respondent file for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyweave.functions.years import year_span
from surveyweave.operators.joins import save_table

# Literacy answer codes: 0 cannot read, 1 reads parts of a sentence, 2 reads a whole sentence,
# 3 no card in the respondent's language, 4 blind or visually impaired.
ELIGIBLE_CODES = (0, 1, 2, 3, 4)
LITERATE_CODES = (1, 2)
LITERACY = {0: "none", 1: "part", 2: "full", 3: "no_card", 4: "blind"}
WEIGHT_SCALE = 1_000_000.0


# Residence codes: 1 urban, 2 rural.
RESIDENCE = {1: "urban", 2: "rural"}

# Records that one task holds at once while it looks for repeats.
RECORDS_PER_TASK = 500_000


def final_files(files: DataFrame, folder_formats: DataFrame) -> DataFrame:
    """Decodable files of the format that their folder's final rows came from: ``_file, SURVEY`` and the rest.

    They are saved, so the planner sees that they are few and leaves the records in place to join them.
    """
    return save_table(files.join(folder_formats, ["FolderName", "format"]).select(
        F.col("name").alias("_file"), F.col("SurveyId").alias("SURVEY"), "format",
        F.col("ISO3_CountryCode").alias("ISO"), F.col("SurveyYearLabel").alias("year"),
    ), "final-files")


def _distinct_records(df: DataFrame, files: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns``, with ``SURVEY`` and ``cluster`` among them, of the records of ``files``; exact repeats count once.

    A hash stands for a record's other fields. Records are dealt by cluster before repeats are looked for,
    to more tasks the more records there are, so the memory of a task doesn't grow with the tables.
    """
    # Hashing passes over nulls, so which fields are null is hashed as well.
    row = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
    tasks = df.count() // RECORDS_PER_TASK + 1
    chosen = df.withColumn("_row", row).join(files, F.col("source_file") == F.col("_file")).select(*columns, "_row")
    return chosen.repartition(tasks, "SURVEY", "cluster").distinct().drop("_row")


def _respondents(df: DataFrame, files: DataFrame, sex: str, prefix: str) -> DataFrame:
    """Distinct respondent rows of the chosen files with the literacy answer (v155, else v108), the sample weight,
    the age, the cluster and the place of residence."""
    answer = F.coalesce(F.col(f"{prefix}155"), F.col(f"{prefix}108"))
    code = F.col(f"{prefix}025")
    residence = F.when(code == 1, F.lit(RESIDENCE[1])).when(code == 2, F.lit(RESIDENCE[2]))
    return _distinct_records(
        df, files, *(c for c in files.columns if c != "_file"), F.lit(sex).alias("sex"), answer.alias("_answer"),
        (F.col(f"{prefix}005") / F.lit(WEIGHT_SCALE)).alias("_w"), residence.alias("residence"),
        F.col(f"{prefix}001").alias("cluster"), F.col(f"{prefix}012").alias("age"),
    )


def literacy_by_survey(women: DataFrame, men: DataFrame, files: DataFrame, folder_formats: DataFrame,
                       by_residence: bool = False) -> DataFrame:
    """Weighted share of literate respondents per survey and sex.

    ``files``: decodable files (name, format, FolderName, SurveyId); ``folder_formats``: for each
    linked folder, the format its final rows came from. Only respondents of those files count.
    Exact repeats are removed first (a partially aggregated distinct). ``by_residence`` adds the
    urban/rural split (other or missing residence codes form a null group).
    """
    chosen = final_files(files, folder_formats).select("_file", "SURVEY")
    respondents = _respondents(women, chosen, "female", "v").unionByName(_respondents(men, chosen, "male", "mv"))
    eligible = respondents.where(F.col("_answer").isin(*ELIGIBLE_CODES))
    lit = F.col("_answer").isin(*LITERATE_CODES)
    group = ["SURVEY", "sex"] + (["residence"] if by_residence else [])
    agg = eligible.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.sum(F.when(lit, F.col("_w")).otherwise(F.lit(0.0))).alias("_num"),
        F.sum("_w").alias("_den"),
    )
    return agg.select(
        *group, "n_eligible",
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("literate_share"),
    )


def literacy_trend(women: DataFrame, men: DataFrame, files: DataFrame, surveys: DataFrame) -> DataFrame:
    """Change in the weighted literate share from one survey of a country to the next, per sex.

    ``files`` as from :func:`final_files`; ``surveys`` gives each ``SURVEY`` its ``ISO`` and year
    ``label``. Standard errors come from the spread between clusters, whose members answer alike; a
    share from one cluster has none. Rows are reduced to clusters first, so only their sums are
    joined to the survey's share. Surveys without a start year have no place in the order.
    """
    chosen = files.select("_file", "SURVEY")
    rows = _respondents(women, chosen, "female", "v").unionByName(_respondents(men, chosen, "male", "mv"))
    literate = F.when(F.col("_answer").isin(*LITERATE_CODES), F.col("_w")).otherwise(0.0)
    clusters = rows.where(F.col("_answer").isin(*ELIGIBLE_CODES)).groupBy("SURVEY", "sex", "cluster").agg(
        F.sum(literate).alias("_y"), F.sum("_w").alias("_w")
    )
    totals = clusters.groupBy("SURVEY", "sex").agg(
        (F.try_divide(F.sum("_y"), F.sum("_w"))).alias("share"), F.sum("_w").alias("_total"), F.count("*").alias("_n")
    ).where(F.col("_total") > 0)
    squares = F.sum(F.pow(F.col("_y") - F.col("share") * F.col("_w"), 2))
    shares = clusters.join(totals, ["SURVEY", "sex"]).groupBy("SURVEY", "sex", "share", "_total", "_n").agg(
        F.when(F.col("_n") > 1, F.col("_n") / (F.col("_n") - 1) * squares / F.pow("_total", F.lit(2))).alias("_var")
    )
    start, _ = year_span(F.col("label"))
    dated = shares.join(surveys.withColumn("_start", start).where(F.col("_start").isNotNull()), "SURVEY")
    order = Window.partitionBy("ISO", "sex").orderBy("_start", "SURVEY")
    before = {c: F.lag(c).over(order) for c in ("SURVEY", "share", "_var")}
    return dated.select(
        "ISO", "sex", "SURVEY", before["SURVEY"].alias("previous"), "share", before["share"].alias("previous_share"),
        (F.col("share") - before["share"]).alias("change"), F.sqrt(F.col("_var") + before["_var"]).alias("std_error"),
    ).where(F.col("previous").isNotNull())


def _household_context(household: DataFrame, files: DataFrame) -> DataFrame:
    """Household size, relation to the head and wealth score of person keys that one member holds.

    Exact repeats count once: a key has one row when the least and greatest hash of its rows agree.
    """
    # Hashing passes over nulls, so which fields are null is hashed as well.
    row = F.xxhash64(*household.columns, *(F.col(c).isNull() for c in household.columns))
    dim = files.select(F.col("name").alias("_file"), F.col("SurveyId").alias("SURVEY"), "format")
    return (
        household.where(F.col("hvidx").isNotNull()).withColumn("_row", row)
        .join(dim, F.col("source_file") == F.col("_file"))
        .groupBy("SURVEY", "format", F.col("hv001").alias("cluster"), F.col("hv002").alias("household"),
                 F.col("hvidx").alias("line"))
        .agg(F.min("_row").alias("_least"), F.max("_row").alias("_greatest"), F.min("hv009").alias("hh_size"),
             F.min("hv101").alias("relation"), F.min("hv271").alias("wealth_score"))
        .where(F.col("_least") == F.col("_greatest")).drop("_least", "_greatest")
    )


def pooled_respondents(household: DataFrame, women: DataFrame, men: DataFrame, files: DataFrame,
                       folder_formats: DataFrame) -> DataFrame:
    """One row per distinct woman's or man's record of the finished surveys, for analysis across surveys.

    Literacy is a category that does not depend on the language of a file's labels. The household
    columns are null when no member, or more than one, holds the respondent's key.
    """
    key = ["SURVEY", "format", "cluster", "household", "line"]
    people = _people(women, men, final_files(files, folder_formats))
    return people.join(_household_context(household, files), key, "left").select(
        *(c for c in people.columns if c != "format"), "hh_size", "relation", "wealth_score"
    )


def _people(women: DataFrame, men: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distinct women's and men's records of the ``chosen`` files, in one shape."""
    parts = []
    for df, sex, p, name in ((women, "female", "v", "caseid"), (men, "male", "mv", "mcaseid")):
        answer = F.coalesce(f"{p}155", f"{p}108")
        category = F.lit(None).cast("string")
        for code, text in LITERACY.items():
            category = F.when(answer == code, text).otherwise(category)
        parts.append(_distinct_records(
            df, chosen, "SURVEY", "ISO", "year", F.lit(sex).alias("sex"), F.col(name).alias("respondent_id"),
            F.col(f"{p}001").alias("cluster"), F.col(f"{p}002").alias("household"), F.col(f"{p}003").alias("line"),
            F.col(f"{p}012").alias("age"), (F.col(f"{p}005") / F.lit(WEIGHT_SCALE)).alias("weight"),
            category.alias("literacy"), "format",
        ))
    return parts[0].unionByName(parts[1])


def household_literacy(household: DataFrame, women: DataFrame, men: DataFrame, files: DataFrame,
                       folder_formats: DataFrame) -> DataFrame:
    """Per household of the finished surveys: its members, respondents who answered, and those who can read.

    ``status`` is ``reader``, ``no_reader``, or ``unknown`` where nobody answered. Exact repeats count once.
    Members and respondents are counted in one grouping, so households known from either side stay.
    """
    chosen = final_files(files, folder_formats)
    key = ("SURVEY", "cluster", "household")
    members = _distinct_records(
        household, chosen, "SURVEY", F.col("hv001").alias("cluster"), F.col("hv002").alias("household")
    ).select(*key, F.lit(1).alias("_member"), F.lit(None).alias("_answer"))
    asked = _people(women, men, chosen).select(*key, F.lit(0).alias("_member"), F.col("literacy").alias("_answer"))
    readers = F.count_if(F.col("_answer").isin("part", "full"))
    answered = F.count_if(F.col("_answer").isin("none", "part", "full", "blind"))
    return members.unionByName(asked).groupBy(*key).agg(
        F.sum("_member").alias("n_members"), answered.alias("n_answered"), readers.alias("n_readers"),
        F.when(readers > 0, "reader").when(answered > 0, "no_reader").otherwise("unknown").alias("status"),
    )


def indicator_values(women: DataFrame, men: DataFrame, files: DataFrame, indicators: DataFrame) -> DataFrame:
    """Literacy indicators of each survey, as a submission would report them: the literate in percent.

    ``files`` as from :func:`final_files`; ``indicators`` has the distinct names in ``indicator``, such as
    ``LR.AG15T24.F`` for women of 15 to 24. Other names are passed over. Respondents are added up by age
    first, so the age ranges meet a few rows for each survey.
    """
    chosen = files.select("_file", "SURVEY", "ISO", "year")
    survey = ("SURVEY", "ISO", "year")
    rows = _respondents(women, chosen, "female", "v").unionByName(_respondents(men, chosen, "male", "mv"))
    literate = F.when(F.col("_answer").isin(*LITERATE_CODES), F.col("_w")).otherwise(0.0)
    by_age = save_table(
        rows.where(F.col("_answer").isin(*ELIGIBLE_CODES) & F.col("age").isNotNull()).groupBy(*survey, "sex", "age").agg(
            F.count("*").alias("_n"), F.sum(literate).alias("_literate"), F.sum("_w").alias("_total")), "literacy-by-age")
    oldest = by_age.agg(F.max("age")).first()[0] or 0
    parts = [F.regexp_extract("indicator", r"^LR\.AG([0-9]+)T([0-9]+)(\.[FM])?\z", k) for k in (1, 2, 3)]
    # An age with more digits than a number can hold is beyond everyone.
    low, high = (F.least(F.coalesce(p.try_cast("long"), F.lit(oldest + 1)), F.lit(oldest + 1)) for p in parts[:2])
    sexes = F.when(parts[2] == ".F", F.array(F.lit("female"))).when(parts[2] == ".M", F.array(F.lit("male"))).otherwise(
        F.array(F.lit("female"), F.lit("male")))
    wanted = indicators.select("indicator").distinct().where(parts[0] != "").where(low <= high)
    wanted = wanted.select("indicator", F.explode(F.sequence(low, high)).alias("age"), sexes.alias("_s")).select(
        "indicator", "age", F.explode("_s").alias("sex"))
    return by_age.join(wanted, ["sex", "age"]).groupBy(*survey, "indicator").agg(
        F.sum("_n").alias("n_eligible"),
        F.when(F.sum("_total") != 0, 100 * F.sum("_literate") / F.sum("_total")).alias("obs_value"),
        F.min("age").alias("youngest"), F.max("age").alias("oldest"),
    )
