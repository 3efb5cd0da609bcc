"""Exact token counts for every context limit, from a histogram of encoded lengths.

Documents are aggregated by their length, so what follows works on distinct lengths alone. Sums over
all longer documents then answer, for any limit, how many tokens a cut at that limit keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored

BLOCK = 1024  # lengths per block: sums run inside blocks first, then over the blocks' totals


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many rows have each length. Null lengths count as 0."""
    return lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each distinct length, read as a context limit, with exact totals.

    ``docs_longer`` and ``tokens_longer`` cover documents beyond the limit, ``truncated_tokens`` is
    what remains when every document is cut at the limit, ``tokens_within`` is what documents within
    it hold, and ``quantile`` is the share of documents within it. An empty table gives no rows.
    """
    # Written once: both the lengths and their blocks are read from it, and encoding is costly.
    rows = stored(histogram, "length-histogram").withColumn("_block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "_tokens", F.col("n_tokens") * F.col("n_docs")
    )
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        rows.groupBy("_block")
        .agg(F.sum("n_docs").alias("_docs"), F.sum("_tokens").alias("_sum"))
        .select(
            "_block",
            F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_after"),
            F.coalesce(F.sum("_sum").over(longer), F.lit(0)).alias("_tokens_after"),
            F.sum("_docs").over(everything).alias("total_docs"),
            F.sum("_sum").over(everything).alias("total_tokens"),
        )
    )
    inside = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(blocks, "_block")
        .withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(inside), F.lit(0)) + F.col("_docs_after"))
        .withColumn("tokens_longer", F.coalesce(F.sum("_tokens").over(inside), F.lit(0)) + F.col("_tokens_after"))
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("total_tokens") - F.col("tokens_longer")).alias("tokens_within"),
            (F.col("total_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias(
                "truncated_tokens"
            ),
            (1 - F.col("docs_longer") / F.col("total_docs")).alias("quantile"),
            "total_docs",
            "total_tokens",
        )
    )


def totals_at(limits: DataFrame, limit: int) -> DataFrame:
    """``docs_within`` and ``truncated_tokens`` for any limit, also one that no document has."""
    within = F.col("n_tokens") <= limit
    return limits.agg(
        F.coalesce(F.sum(F.when(within, F.col("n_docs"))), F.lit(0)).alias("docs_within"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("truncated_tokens"),
    )
