"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored, tasks_for


def _settled(links: DataFrame) -> bool:
    """Whether each node with a link to a smaller node has no other link, so that it hangs on its root."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of links ``a``, ``b`` that isn't one.

    Links are rewired to ever smaller nodes until each node hangs on its root (alternating large and
    small stars), which takes a few rounds whatever the shape. A round moves each link once; a node
    with very many links is spread over tasks by the join. ``links`` is read twice, so store it first.
    """
    tasks = tasks_for(links.sparkSession, links.count())  # rewiring never adds links

    def smallest(links: DataFrame) -> DataFrame:
        """Each ``a`` with the smallest node among itself and its neighbours, as ``root``."""
        return stored(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("root")).coalesce(tasks), "graph-roots")

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct().coalesce(tasks), "graph-links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(large.distinct().coalesce(tasks), "graph-links")
        small = large.join(smallest(large), "a")
        small = small.select("a", F.col("root").alias("b")).unionByName(
            small.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        )
        links = stored(small.distinct().coalesce(tasks), "graph-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
