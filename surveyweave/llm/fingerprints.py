"""Fingerprints of texts by winnowing.

Every run of ``GRAM`` characters is hashed, and of every ``WINDOW`` consecutive hashes the least is kept,
the rightmost of equal ones, with its position. Two texts that share ``GRAM + WINDOW - 1`` characters in a
row therefore share a hash, and the positions tell where; shorter than ``GRAM`` nothing is matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.words import mix

GRAM, WINDOW = 24, 77
BLOCK = 1 << 16  # windows worked on at once, so that a long text needs little memory

_BASE = 0x9E3779B97F4A7C15
_SPAN = BLOCK + WINDOW + GRAM


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [base % (1 << 64)] * _SPAN, dtype=np.uint64))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def gram_hashes(points: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash for each run of ``gram`` code points; fewer points are one run."""
    gram = min(gram, len(points))
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * _UP[: len(points)], out=sums[1:])
    starts = len(points) - gram + 1
    return mix((sums[gram:] - sums[:starts]) * _DOWN[:starts])


def least_of_windows(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the least hash of each window, the rightmost of equal ones; fewer hashes are one window."""
    window, span = min(window, len(hashes)), 1
    values, at = hashes, np.arange(len(hashes), dtype=np.int32)
    while span < window:  # two overlapping spans give the least of a longer one
        step = min(span, window - span)
        right = values[step:] <= values[:-step]
        values = np.where(right, values[step:], values[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    return at[np.concatenate(([True], at[1:] != at[:-1]))]


@lru_cache(maxsize=8)  # neighbouring rows and columns often hold the same text
def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text, as signed longs, and their positions in it, ascending."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    hashes, places = [], []
    windows = max(len(points) - GRAM - WINDOW + 2, min(len(points), 1))
    for at in range(0, windows, BLOCK):
        own = gram_hashes(points[at : at + min(BLOCK, windows - at) + WINDOW + GRAM - 2])
        kept = least_of_windows(own)
        hashes.append(own[kept])
        places.append(kept.astype(np.int64) + at)
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)  # blocks share their edge
    return np.concatenate(hashes)[first].view(np.int64), places


def fingerprint_texts(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column that ``columns`` names by its fingerprint, under the name given there.

    A fingerprint is an array of ``position`` and ``hash`` in text order. A null or empty text has an
    empty one, a text shorter than ``GRAM`` a single hash. All other columns stay.
    """
    rest = [c for c in rows.columns if c not in columns]
    kind = "array<struct<position: bigint, hash: bigint>>"
    types = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in rest]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: [] for name in columns}
            texts = {name: batch.column(name) for name in columns}
            for i in range(batch.num_rows):
                for name, own in found.items():
                    own.append(winnow(texts[name][i].as_py() or ""))
            arrays = []
            for own in found.values():
                offsets = np.cumsum([0, *(len(h) for h, _ in own)], dtype=np.int32)
                pairs = [np.concatenate(x) if own else np.zeros(0, np.int64) for x in zip(*own)]
                hashes, places = pairs or (np.zeros(0, np.int64),) * 2
                arrays.append(pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([places, hashes], ["position", "hash"])))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *arrays], names=[*rest, *columns.values()])

    picked = rows.select(*(F.col(f"`{c}`") for c in (*rest, *columns)))
    return picked.mapInArrow(work, ", ".join([*types, *(f"`{c}` {kind}" for c in columns.values())]))


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that the other one has too; 1 for two empty ones."""
    one, other = one["hash"], other["hash"]
    shared, either = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.when(either == 0, F.lit(1.0)).otherwise(2 * shared / (either + shared))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``position:hash`` in hexadecimal, joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))), ",")


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its edited copy, and how like the text's is to that and to the next text's.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``next_text``.
    """
    rows = texts.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "text", "edited", "next_text",
    )
    own, edited, following = F.col("own"), F.col("changed"), F.col("following")
    return fingerprint_texts(rows, {"text": "own", "edited": "changed", "next_text": "following"}).select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"),
    )
