"""One-to-one pairing of near-miss cited rounds with catalogue rounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_assignment(gains: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs of the greatest total gain, each row and column used at most once.

    Rows are added one by one. Each takes the cheapest chain of exchanges to a free column, measured with
    prices that keep every earlier row content (the Hungarian method). Pairs without gain are left out.
    """
    if gains.shape[0] > gains.shape[1]:
        return sorted((i, j) for j, i in best_assignment(gains.T))
    rows, columns = gains.shape
    row_price, price = np.zeros(rows), np.zeros(columns + 1)
    owner = np.full(columns + 1, -1)  # the last column stands for the row that looks for a place
    for row in range(rows):
        owner[columns], at = row, columns
        least, before = np.full(columns, np.inf), np.full(columns, columns)
        seen = np.zeros(columns + 1, dtype=bool)
        while owner[at] >= 0:
            seen[at] = True
            here = -gains[owner[at]] - row_price[owner[at]] - price[:columns]
            better = ~seen[:columns] & (here < least)
            least[better], before[better] = here[better], at
            step = np.where(seen[:columns], np.inf, least)
            then = int(step.argmin())
            row_price[owner[seen]] += step[then]
            price[seen] -= step[then]
            least[~seen[:columns]] -= step[then]
            at = then
        while at != columns:
            owner[at], at = owner[before[at]], before[at]
    return sorted((int(owner[j]), j) for j in range(columns) if owner[j] >= 0 and gains[owner[j], j] > 0)


def _pair_country(rows: pd.DataFrame) -> pd.DataFrame:
    years, labels = sorted(rows["year"].unique()), sorted(rows["SurveyYearLabel"].unique())
    gains = np.zeros((len(years), len(labels)))
    gains[np.searchsorted(years, rows["year"]), np.searchsorted(labels, rows["SurveyYearLabel"])] = rows["overlap"]
    pairs = dict(best_assignment(gains))
    overlaps = [int(gains[i, pairs[i]]) if i in pairs else 0 for i in range(len(years))]
    return pd.DataFrame({
        "ISO": rows["ISO"].iloc[0], "year": years, "SurveyYearLabel": [labels[pairs[i]] if i in pairs else None for i in range(len(years))],
        "overlap": overlaps, "country_overlap": sum(overlaps),
    })


def pair_rounds_once(candidates: DataFrame) -> DataFrame:
    """At most one candidate for each cited round and one cited round for each candidate, of the greatest total overlap.

    ``candidates`` has ``ISO``, ``year``, ``SurveyYearLabel`` and the ``overlap`` of both in calendar
    years. Countries are paired apart; one has no more rounds than years and spans to name them.
    """
    return candidates.distinct().groupBy("ISO").applyInPandas(
        _pair_country, "ISO string, year string, SurveyYearLabel string, overlap long, country_overlap long"
    ).select("ISO", "year", F.col("SurveyYearLabel"), "overlap", "country_overlap")
