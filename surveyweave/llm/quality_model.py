"""Quality scores by positive-unlabelled learning.

Trusted good documents and unlabelled web text are enough: with the share of good documents in the text known,
the risk of a classifier can be estimated without trusted bad examples. That share is itself estimated from
the two. The model is linear in the frequencies of a text's bytes and the share of its repeated words. With
squared loss its risk depends on the data only through sums of products of features, which Spark adds up over
all unlabelled documents in one pass. A second pass counts scores for the share of good documents, a third one
scores all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.statistics import repeated_words
from surveyweave.llm.words import hash_words, text_blocks

SAMPLE = 10_000  # trusted documents at most that the model is fitted on; of the unlabelled ones it takes all
FEATURES = 260  # the last one is constant
THRESHOLD = 0.3
UNIT = 1024  # features count in whole parts of 1, so that sums don't depend on their order
BINS, REACH = 2_000, 4.0  # margins are counted in so many bins from -REACH to REACH
STEEPNESS = np.log(7 / 3) / 0.4  # a margin m means a chance of about (1 + m) / 2; exact at 0.5 and at 0.3


def text_features(column: pa.Array) -> np.ndarray:
    """A row for each text: square roots of byte frequencies, repetition, length and a constant."""
    out = np.ones((len(column), FEATURES), dtype=np.float32)
    for row, data, offsets in text_blocks(column):
        words = hash_words(data, offsets)
        for i in range(len(offsets) - 1):
            text, own = data[offsets[i] : offsets[i + 1]], words.hashes[words.bounds[i] : words.bounds[i + 1]]
            out[row + i, :256] = np.sqrt(np.bincount(text, minlength=256) / max(len(text), 1))
            out[row + i, 256] = repeated_words(own) / max(len(own), 1)
            out[row + i, 257] = np.count_nonzero(own[1:] == own[:-1]) / max(len(own), 1)
            out[row + i, 258] = np.log1p(len(text)) / 10
    return out


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk with squared loss, from sums of products of features.

    ``prior`` is the share of positives in the unlabelled rows. The part of the risk that stands for
    negatives is ``risk of unlabelled as negative - prior * risk of positives as negative``. A true risk
    can't be below zero; where the estimate is, the weights fit chance, and are held smaller until it isn't.
    """
    positive, unlabelled = positive / positive[-1, -1], unlabelled / unlabelled[-1, -1]
    centre = unlabelled[-1].copy()
    spread = np.sqrt(np.maximum(np.diag(unlabelled) - centre**2, 0)) + 1e-3
    centre[-1], spread[-1] = 0, 1  # the constant stays
    change = (np.eye(len(centre)) - np.outer(centre, np.eye(len(centre))[-1])) / spread[:, None]
    positive, unlabelled = change @ positive @ change.T, change @ unlabelled @ change.T
    penalty = 0.1
    while True:
        weights = np.linalg.solve(unlabelled + penalty * np.eye(len(centre)), 2 * prior * positive[-1] - unlabelled[-1])
        as_negative = weights @ (unlabelled - prior * positive) @ weights + 2 * weights @ (unlabelled - prior * positive)[-1]
        if as_negative + 1 - prior >= 0:
            return weights @ change
        penalty *= 1.5


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in unlabelled rows, from counts of both by rising margin.

    Above any margin, unlabelled rows are at least that share times as frequent as positives. The least ratio
    is the estimate; a margin that few rows exceed must beat the others by more than chance.
    """
    p, u = (np.cumsum(x[::-1]) / x.sum() for x in (positive, unlabelled))
    chance = sum(np.sqrt(np.log(40) / 2 / x.sum()) for x in (positive, unlabelled))
    best = np.argmin((u + chance) / np.maximum(p, 1e-12))
    return float(u[best] / p[best])


def _kinds(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Unlabelled rows (0, 1) and trusted ones (2, 3), each in two halves."""
    half = batch.column("half").to_numpy(zero_copy_only=False)
    trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
    yield from ((0, half == 0), (1, half == 1), (2, trusted & (half == 0)), (3, trusted & (half == 1)))


def _sum_by_place(rows: DataFrame, measure: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """Sums over all rows of what ``measure`` adds to an array of ``size`` whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            measure(batch, total)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "n"])

    sums = np.zeros(size, dtype=np.int64)
    for row in rows.mapInArrow(add, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        sums[row.place] = row.n
    return sums


def _products(batch: pa.RecordBatch, total: np.ndarray) -> None:
    features = np.rint(text_features(batch.column("text")) * UNIT).astype(float)
    for kind, chosen in _kinds(batch):
        rows = features[chosen]
        total.reshape(4, FEATURES, FEATURES)[kind] += np.triu(rows.T @ rows).astype(np.int64)


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, prior: float | None = None) -> np.ndarray | None:
    """Fit the model on up to ``SAMPLE`` trusted documents and all unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality``; 1 marks a trusted document, other labels aren't used. Only rows
    where ``may_learn`` (over ``doc_id``) holds take part. ``prior``, the share of good documents, is estimated
    where it isn't given: each half of the documents is judged by weights that the other half gave. With too
    few documents for that it is 0.5. Returns None where there is nothing to learn from.
    """
    known = labels.where(may_learn & (F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    trusted = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).withColumn("trusted", F.lit(True))
    # The sample's size is fixed, so sending its ids to every task is safe at any scale.
    rows = docs.where(may_learn & F.col("doc_id").isNotNull()).join(F.broadcast(trusted), "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"), F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    )
    sums = _sum_by_place(rows, _products, 4 * FEATURES**2).reshape(4, FEATURES, FEATURES) / UNIT**2
    sums = sums + np.triu(sums, 1).transpose(0, 2, 1)
    counts = sums[:, -1, -1]
    if not counts[2:].any():
        return None
    if prior is None and counts.all():
        halves = np.stack([fit(sums[3], sums[1], 0.5), fit(sums[2], sums[0], 0.5)])

        def margins(batch: pa.RecordBatch, total: np.ndarray) -> None:
            found = text_features(batch.column("text")) @ halves.T
            bins = np.clip((found / REACH + 1) * BINS / 2, 0, BINS - 1).astype(int)
            for kind, chosen in _kinds(batch):
                total.reshape(4, BINS)[kind] += np.bincount(bins[chosen, kind % 2], minlength=BINS)

        seen = _sum_by_place(rows, margins, 4 * BINS).reshape(4, BINS)
        prior = (estimate_prior(seen[2], seen[0]) + estimate_prior(seen[3], seen[1])) / 2
    prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    return fit(sums[2] + sums[3], sums[0] + sums[1], prior)


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) for every row of ``docs``.

    Null texts are scored as empty ones. Without a model every score is 0.5.
    """
    weights = np.zeros(FEATURES) if weights is None else weights

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = text_features(batch.column("text")) @ weights
            found = 1 / (1 + np.exp(-np.clip(STEEPNESS * margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
