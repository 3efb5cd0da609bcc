"""Removal of repeated passages by overlapping windows of three lines, in DataFrame operations only.

Lines also end where a sentence does, so that passages within a line are found. Every three
consecutive lines are hashed. A window that occurs more than once is kept where it occurs first, by
document id and position; every later occurrence covers its three lines, covered lines are merged,
and the text that remains is what lies between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored

WINDOW = 3
# A line ends with a line break, or with the space behind a sentence; initials and the like end no sentence.
_ENDS = (
    r"""[\n.!?。！？](?:(?<=\n)|(?<=[^\s.]{2}[.!?])["'”’)\]]?[\x20\t]{1,4}(?=\S)|(?<=[。！？])(?=[^\s”’」』）]))"""
)
_MARK = "\uffff"
# The places behind such ends, found without a mark. That takes three times as long.
_STARTS = r"""(?<=\n)|(?<=[\x20\t])(?=\S)(?<=[^\s.]{2}[.!?]["'”’)\]]?[\x20\t]{1,4})|(?<=[。！？])(?=[^\s”’」』）])"""


def _lines(text: str | Column) -> Column:
    """The lines of a text column, each with the white space that ends it."""
    marked = F.split(F.regexp_replace(text, _ENDS, "$0" + _MARK), _MARK)
    return F.when(F.contains(text, F.lit(_MARK)), F.split(text, _STARTS)).otherwise(marked)


def _windows(docs: DataFrame) -> DataFrame:
    """``window`` and ``check`` hashes with the place (``doc_id``, text hash, first line) where each starts.

    A text of fewer than three lines is one window. Windows of blank lines are left out.
    """
    lines = F.transform(_lines("text"), lambda line: F.xxhash64(F.trim(line, F.lit(" \t\n"))))
    blank = F.xxhash64(F.lit(""))
    hashed = docs.where(F.trim("text") != "").select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("h"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("h") - WINDOW, F.lit(0)))
    entries = F.transform(
        starts,
        lambda i: F.when(
            (F.get("h", i) != blank)
            | (F.coalesce(F.get("h", i + 1), blank) != blank)
            | (F.coalesce(F.get("h", i + 2), blank) != blank),
            # Two hashes, as among very many windows one of 64 bits would take some for repeats wrongly.
            F.struct(*(f(F.get("h", i), F.get("h", i + 1), F.get("h", i + 2)).alias(c) for f, c in ((F.xxhash64, "window"), (F.hash, "check")))),
        ),
    )
    rows = hashed.select("doc_id", "text_hash", F.posexplode(entries).alias("line", "own")).where(F.col("own").isNotNull())
    return rows.select("own.window", "own.check", "doc_id", "text_hash", "line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with later occurrences: ``doc_id``, ``text_hash`` and sorted ``starts`` of windows."""
    key = ["window", "check"]
    windows = stored(_windows(docs), "line-windows")  # read twice, hashed once
    repeated = stored(windows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key), "repeated-windows")
    # The repeated table is written first, so that the join can split the partition of a very common window.
    places = stored(windows.join(repeated, key).select(*key, F.struct("doc_id", "text_hash", "line").alias("place")), "window-places")
    first = stored(places.groupBy(*key).agg(F.min("place").alias("first")), "first-places")
    return (
        places.join(first, key)
        .where(~F.col("place").eqNullSafe(F.col("first")))
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.sort_array(F.collect_set("place.line")).alias("starts"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages taken out of ``text``.

    ``n_removed_lines`` is added. Rows that share id and text are one document: they stay alike, so
    none loses what it has in common with the others. A null or blank text stays as it is, a text whose
    every line is repeated becomes empty. Lines, which also end with each sentence, are compared without
    surrounding spaces. What stays keeps its line breaks and spaces.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "starts")
    joined = docs.join(
        found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left"
    )
    lines, starts = _lines("text"), F.col("starts")
    # Windows that touch or overlap cover one range, from the first line of one to the last of another.
    first = F.filter(starts, lambda s, i: (i == 0) | (s > F.get(starts, i - 1) + WINDOW))
    last = F.filter(starts, lambda s, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > s + WINDOW))
    joined = joined.withColumns({"_lines": F.when(starts.isNotNull(), lines), "_first": first, "_last": last})
    size = F.size("_lines")

    def kept(begin: Column, i: Column) -> Column:
        """The text from a range's end to the next range, which leaves its line break behind."""
        until = F.coalesce(F.get("_first", i), size)
        text = F.array_join(F.slice("_lines", begin + 1, F.greatest(until - begin, F.lit(0))), "")
        end = F.get("_last", i) + WINDOW
        return (
            F.when(end >= size, F.regexp_replace(text, r"(\n|[\x20\t]+)\z", ""))
            .when(F.endswith(F.get("_lines", end - 1), F.lit("\n")), F.regexp_replace(text, r"[\x20\t]+\z", "\n"))
            .otherwise(text)
        )

    begins = F.concat(F.array(F.lit(0)), F.transform("_last", lambda s: F.least(s + WINDOW, size)))
    removed = F.aggregate(
        F.zip_with("_first", "_last", lambda a, b: F.least(b + WINDOW, size) - a), F.lit(0), lambda n, k: n + k
    )
    return (
        joined.withColumn("n_removed_lines", F.coalesce(removed, F.lit(0)))
        .withColumn("text", F.when(starts.isNull(), F.col("text")).otherwise(F.array_join(F.transform(begins, kept), "")))
        .select(*(F.col(f"`{c}`") for c in docs.columns), "n_removed_lines")
    )
