"""Quality rules: base limits, then robust multivariate outliers per language and source.

Each document that passes the base limits becomes a vector of transformed surface statistics. For
every language and source the minimum-covariance-determinant estimate finds the densest three
quarters of the vectors. Concentration steps alternate between distances to the current centre and
moments of the nearest vectors. They begin on vectors drawn from the group, from many small random
subsets; the one that leads to the least determinant is where the steps over all documents start. A
document whose Mahalanobis distance lies beyond the cutoff is rejected. The estimate of a source counts the more, the more documents it rests on; the rest
is made up by the estimates of the language and of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.statistics import text_statistics
from surveyweave.llm.storage import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Statistic vector and, for each entry, a spread below which differences between texts mean nothing.
TOLERANCES = {
    "symbols": 0.01,
    "word_length": 0.1,
    "marks": 0.05,
    "upper": 0.08,
    "repeats": 0.15,
    "same_lines": 0.15,
}
SHARE = 0.75  # part of a group that the estimate rests on
CUTOFF = 27.9  # chi-squared with six degrees of freedom: one clean document in 10,000 lies beyond
SMALL_GROUP = 100  # documents of a group whose own estimate counts for half
DRAWN = 1_000  # different vectors of a group, at most, on which starts are tried
STARTS, BEST = 50, 5  # random subsets, and how many of them are followed to the end
STEPS = 4  # over all documents

_P = len(TOLERANCES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]


def _vector() -> dict[str, Column]:
    chars, words = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / chars,
        "word_length": F.log(chars / words),
        "marks": F.sqrt(F.col("n_marks") / chars),
        "upper": F.sqrt(F.col("n_upper") / chars),
        "repeats": F.col("n_repeat_words") / words,
        "same_lines": F.col("n_dup_lines") / (F.col("n_dup_lines") + 10.0),
    }


def _chi2_below(x: float, freedom: int) -> float:
    """Chi-squared distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _consistency() -> float:
    """What the covariance of the nearest ``SHARE`` of normal vectors must be multiplied by."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_below(middle, _P) < SHARE else (low, middle)
    return SHARE / _chi2_below(low, _P + 2)


_TOLERANCE = np.diag(np.square(list(TOLERANCES.values())))
_ESTIMATE = "group_key string, centre array<double>, precision array<double>"


def _concentrate(rows: np.ndarray, subset: np.ndarray, steps: int, scale: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Determinant and inverse of the covariance after some steps from a subset of ``rows``, and the subset reached."""

    def covariance(factor: float) -> np.ndarray:
        away = subset - subset.mean(axis=0)
        return away.T @ away / len(subset) * factor + _TOLERANCE

    inverse, near = np.linalg.inv(covariance(1.0)), math.ceil(SHARE * len(rows))
    for _ in range(steps):
        away = rows - subset.mean(axis=0)
        subset = rows[np.argpartition((away @ inverse * away).sum(axis=1), near - 1)[:near]]
        inverse = np.linalg.inv(covariance(scale))
    return float(np.linalg.det(covariance(scale))), inverse, subset


def _starts(members: DataFrame, scale: float) -> DataFrame:
    """An estimate of each group to start from.

    Vectors are drawn by their hash, so that copies count once and a task that runs again draws the same.
    """
    names = list(TOLERANCES)
    drawn = members.groupBy("group_key", F.pmod(F.xxhash64(*names), F.lit(DRAWN)).alias("_slot")).agg(
        F.min(F.struct(F.xxhash64(F.lit(1), *names).alias("order"), *names)).alias("_v")
    )

    def best(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values(["order", *names])[names].to_numpy()
        subsets = (np.random.default_rng(k).integers(0, len(rows), _P + 1) for k in range(STARTS))
        tried = sorted((_concentrate(rows, rows[own], 2, scale) for own in subsets), key=lambda x: x[0])[:BEST]
        _, inverse, subset = min((_concentrate(rows, own, 10, scale) for *_, own in tried), key=lambda x: x[0])
        return pd.DataFrame({"group_key": group["group_key"].iloc[:1], "centre": [subset.mean(axis=0)], "precision": [inverse.ravel()]})

    # Dealt by number, as Spark would put these few rows into one task, and the steps take time.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = drawn.select("group_key", "_v.*").repartition(tasks, "group_key").groupBy("group_key")
    return stored(groups.applyInPandas(best, _ESTIMATE), "quality-estimates")


def _concentrated(members: DataFrame, estimates: DataFrame, scale: float) -> DataFrame:
    """New estimates from the ``SHARE`` of each group's vectors that lie nearest to the old ones."""
    names = list(TOLERANCES)
    rated = members.join(estimates, "group_key").withColumn("distance", _distance()).drop("centre", "precision")
    limits = rated.groupBy("group_key").agg(F.percentile_approx("distance", SHARE, 10_000).alias("limit"))
    nearest = rated.join(stored(limits, "quality-limits"), "group_key").where(F.col("distance") <= F.col("limit"))
    moments = nearest.groupBy("group_key").agg(
        F.array(*(F.avg(n) for n in names)).alias("centre"),
        F.array(*(F.avg(F.col(names[i]) * F.col(names[j])) for i, j in _PAIRS)).alias("products"),
    )

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            precision = []
            for mean, products in zip(frame["centre"], frame["products"]):
                covariance = np.zeros((_P, _P))
                for (i, j), value in zip(_PAIRS, products):
                    covariance[i, j] = covariance[j, i] = value - mean[i] * mean[j]
                precision.append(np.linalg.inv(covariance * scale + _TOLERANCE).ravel())
            yield pd.DataFrame({"group_key": frame["group_key"], "centre": frame["centre"], "precision": precision})

    return stored(moments.mapInPandas(invert, _ESTIMATE), "quality-estimates")


def _distance() -> Column:
    """Squared Mahalanobis distance of a vector to the centre beside it."""
    away = [F.col(n) - F.col("centre")[i] for i, n in enumerate(TOLERANCES)]
    return reduce(lambda a, b: a + b, (F.col("precision")[i * _P + j] * away[i] * away[j] * (1 if i == j else 2) for i, j in _PAIRS))


def robust_distances(points: DataFrame) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance of each row to its source and language.

    The rows need ``_lang``, ``_source`` and the columns of ``TOLERANCES``. Each step reads all rows; only one
    centre and one matrix per group pass between steps.
    """
    levels = [F.to_json(F.struct("_lang", "_source")), F.to_json(F.struct("_lang")), F.lit("all")]
    # Written, as every step reads it.
    members = stored(points.select(F.explode(F.array(*levels)).alias("group_key"), *TOLERANCES), "quality-vectors")
    scale = _consistency()
    estimates = _starts(members, scale)
    for _ in range(STEPS):
        estimates = _concentrated(members, estimates, scale)
    sizes = members.groupBy("group_key").agg(F.count("*").alias("size"))
    estimates = stored(estimates.join(sizes, "group_key").select("group_key", "centre", "precision", "size"), "quality-groups")

    rated, found = points, []
    for k, level in enumerate(levels):
        rated = rated.withColumn("group_key", level).join(estimates, "group_key").withColumns(
            {f"_d{k}": _distance(), f"_w{k}": 1 / (1 + F.pow(SMALL_GROUP / F.col("size"), F.lit(4)))}
        ).drop("group_key", "centre", "precision", "size")
        found += [f"_d{k}", f"_w{k}"]
    own, language = F.col("_w0"), F.col("_w1")
    wider = language * F.col("_d1") + (1 - language) * F.col("_d2")
    return rated.withColumn("distance", own * F.col("_d0") + (1 - own) * wider).drop(*found)


def rate_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document: the columns ``keep``, its counts, ``base_failed``, ``distance``, ``kept``.

    Null and empty texts have no words, so they fail the base limits, which also reject texts whose
    repeated three-word runs cover over half of the words. Null languages or sources form groups of
    their own. Repeated rows are rated alike. ``distance`` is null for base failures.
    """
    rows = docs.select(
        F.struct(*keep).alias("_keep"),
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("_lang"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        "text",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    counted = stored(
        text_statistics(rows, ["_keep", "_lang", "_source"]).withColumn("base_failed", failed), "quality-counts"
    )
    points = counted.where(~F.col("base_failed")).withColumns(_vector())
    rated = robust_distances(points).drop("_lang", "_source", *TOLERANCES)
    rejected = counted.where("base_failed").drop("_lang", "_source").withColumn("distance", F.lit(None).cast("double"))
    return (
        rated.unionByName(rejected)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
        .select("_keep.*", *(c for c in rejected.columns if c != "_keep"), "kept")
    )
