"""Exact top-k search by inner product with a table of distances to pivots.

The distances from every vector to a fixed set of pivots are computed once. By the triangle
inequality each pivot gives a lower bound for the distance of a query and a candidate, the largest one
an upper bound for their score. Candidates are evaluated in the order of these bounds until none of
the rest can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored

PIVOTS = 32
PIVOT_SAMPLE = 1_000  # vectors from which the pivots are chosen
CANDIDATES, QUERIES = 2_048, 4_096  # vectors per block
SCALE = 1024


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component as floor(1024 x); rows with null or non-finite ones go."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * SCALE)).alias("vector")
    )


def choose_pivots(vectors: DataFrame) -> list[np.ndarray]:
    """Up to ``PIVOTS`` vectors of a fixed sample, each the farthest from those before it."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(PIVOT_SAMPLE).collect()
    if not sample:
        return []
    size = len(sample[0].vector)
    rows = np.array([r.vector for r in sample if len(r.vector) == size], dtype=float)
    chosen, nearest = [rows[0]], np.full(len(rows), np.inf)
    while len(chosen) < PIVOTS:
        nearest = np.minimum(nearest, np.linalg.norm(rows - chosen[-1], axis=1))
        if nearest.max() == 0:
            break
        chosen.append(rows[nearest.argmax()])
    return chosen


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=float).reshape(len(column), -1)


def pivot_table(vectors: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """Add ``distances`` to the pivots; a vector of another length than theirs gets none."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            same = frame["vector"].map(len) == (len(pivots[0]) if pivots else -1)
            distances = pd.Series([[]] * len(frame), index=frame.index, dtype=object)
            if same.any():
                rows = _matrix(frame.loc[same, "vector"])
                found = np.stack([np.linalg.norm(rows - p, axis=1) for p in pivots], axis=1)
                distances[same] = pd.Series(list(found), index=frame.index[same])
            yield frame.assign(distances=distances)

    return vectors.mapInPandas(measure, "vec_id long, vector array<long>, distances array<double>")


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of each query's ``k`` best candidates, ties to smaller ids."""
    found = []
    for size in {len(v) for v in queries["vector"]}:
        asked = queries[queries["vector"].map(len) == size]
        held = candidates[candidates["vector"].map(len) == size].sort_values("vec_id")
        if held.empty:
            continue
        vectors, table, ids = _matrix(held["vector"]), _matrix(held["distances"]), held["vec_id"].to_numpy()
        squares = (vectors**2).sum(axis=1)
        for query, own_vector, own_distances in zip(asked["vec_id"], _matrix(asked["vector"]), _matrix(asked["distances"])):
            least = np.abs(table - own_distances).max(axis=1, initial=0)
            # One more than the bound: rounding of the distances must not cut a tie off.
            most = (squares + own_vector @ own_vector - least**2) / 2 + 1 + 1e-9 * squares
            most[ids == query] = -np.inf
            order = np.argsort(-most, kind="stable")
            order = order[: np.count_nonzero(most > -np.inf)]
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            at, step = 0, 8 * k
            while at < len(order) and (len(best) < k or most[order[at]] >= best[-1]):
                some = order[at : at + step]
                best_ids, best = np.concatenate((best_ids, ids[some])), np.concatenate((best, vectors[some] @ own_vector))
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
                at, step = at + step, 2 * step
            found += [(query, int(i), int(s)) for i, s in zip(best_ids, best)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    ``vectors`` has ``vec_id`` and a whole-number ``vector``; rows where ``is_query`` holds are the
    queries. Candidates are all rows of other ids and the same length, repeated rows included; a
    repeated query is answered once. Queries and candidates meet in blocks of bounded size, and only
    the best of each block move on. Scores are exact up to 2**53.
    """
    table = stored(pivot_table(vectors, choose_pivots(vectors)), "pivot-table")
    queries = table.where(is_query).dropDuplicates(["vec_id"])
    n_candidates, n_queries = 1 + table.count() // CANDIDATES, 1 + queries.count() // QUERIES
    place = F.xxhash64("vec_id", "vector")
    left = queries.withColumns({
        "query_block": F.pmod(place, F.lit(n_queries)),
        "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_candidates - 1).cast("long"))),
    })
    right = table.withColumns({
        "block": F.pmod(place, F.lit(n_candidates)),
        "query_block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long"))),
    })

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search_block(asked, held, k), columns=["query_id", "vec_id", "score"]).astype("int64")

    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
