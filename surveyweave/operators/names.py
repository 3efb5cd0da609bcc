"""Proposals for cited country names that the reference list doesn't know: a join on similar spelling.

Names are cut into pairs of neighbouring letters. An edit changes at most two pairs, so of any 2k + 1 pairs
of a name, one is left in every spelling that is k edits away. Only the 2k + 1 rarest pairs of a cited name
are therefore looked up, in an index of the reference names; what they find is measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS_PER_EDIT = 3  # a name may differ by one edit for so many of its letters


def _plain(name: Column) -> Column:
    """Lower case, without white space at either end."""
    return F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+\z", "")


def _pairs(name: Column) -> Column:
    """Each two neighbouring letters, with a mark before the first and after the last letter."""
    marked = F.concat(F.lit("\x02"), name, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, F.lit(2)))


def reference_names(country_codes: DataFrame) -> DataFrame:
    """Spellings of each country: the full name, and its part before the first bracket or comma."""
    full = F.col("COUNTRY_NAME_EN")
    return country_codes.select(
        "COUNTRY_ID", "COUNTRY_NAME_EN", F.explode(F.array_distinct(F.array(full, F.regexp_extract(full, r"^[^(,]*", 0)))).alias("_n")
    ).select("COUNTRY_ID", "COUNTRY_NAME_EN", _plain(F.col("_n")).alias("_name")).distinct()


def suggest_country_names(unmatched: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Reference countries for each unknown name within one edit for every three of its letters, best first.

    ``unmatched`` has ``country`` and ``n_submissions``. ``distance`` counts the letters inserted, deleted
    or replaced, whatever the case. Names without any proposal are absent.
    """
    names = reference_names(country_codes)
    index = names.select("*", F.explode(F.array_distinct(_pairs(F.col("_name")))).alias("_pair"))
    spread = index.groupBy("_pair").agg(F.count("*").alias("_names"))
    cited = unmatched.select("country", "n_submissions", _plain(F.col("country")).alias("_cited")).where("_cited is not null")
    cited = cited.withColumn("_edits", F.floor(F.length("_cited") / LETTERS_PER_EDIT).cast("int"))
    looked_up = cited.select("*", F.explode(_pairs(F.col("_cited"))).alias("_pair")).join(spread, "_pair", "left")
    # Pairs that no reference name has find nothing, so they come first.
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("_names", F.lit(0)).alias("n"), F.col("_pair").alias("pair"))))
    looked_up = looked_up.groupBy("country", "n_submissions", "_cited", "_edits").agg(rarest.alias("_own")).select(
        "country", "n_submissions", "_cited", "_edits",
        F.explode(F.array_distinct(F.slice("_own.pair", F.lit(1), 2 * F.col("_edits") + 1))).alias("_pair"),
    )
    found = looked_up.join(index, "_pair").select("country", "n_submissions", "_cited", "_edits", "COUNTRY_ID", "COUNTRY_NAME_EN", "_name").distinct()
    near = found.withColumn("distance", F.levenshtein("_cited", "_name")).where(F.col("distance") <= F.col("_edits"))
    best = near.groupBy("country", "COUNTRY_ID", "COUNTRY_NAME_EN", "n_submissions").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("country").orderBy("distance", "COUNTRY_ID", "COUNTRY_NAME_EN")
    return best.select(
        "country", "COUNTRY_ID", "COUNTRY_NAME_EN", "distance", F.row_number().over(order).alias("rank"), "n_submissions"
    )
