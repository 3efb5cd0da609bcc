"""Vectorised word hashing over Arrow text columns, shared by the operators that compare word runs.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``, so UTF-8 text needs no
decoding. Word hashes are 64-bit, equal in every process, and computed for whole blocks of text at
once with prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSE_POWERS = _powers(_BASE_INVERSE, BLOCK_BYTES + 1)


@dataclass
class Words:
    """Words of a block of texts: byte spans, hashes and, per text, its range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _hash_block(data: np.ndarray, cuts: np.ndarray, values: np.ndarray):
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = word[cuts]
    last[cuts - 1] = word[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    n = len(data) + 1
    up, down = (_POWERS, _INVERSE_POWERS) if n <= len(_POWERS) else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(values[data] * up[: n - 1], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Words of the texts that lie one after another in ``data`` (``offsets`` has their bounds).

    ``fold_case`` treats A-Z as a-z. Long data is worked through in blocks that end at white space.
    """
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    parts, at = [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):
            while end < len(data):  # a word longer than a block stays whole
                gaps = np.flatnonzero(_SPACE[data[end : end + BLOCK_BYTES]])
                if len(gaps):
                    end += int(gaps[0])
                    break
                end += BLOCK_BYTES
        end = min(end, len(data))
        starts, ends, hashes = _hash_block(data[at:end], offsets - at, values)
        parts.append((starts + at, ends + at, hashes))
        at = end
    if not parts:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    starts, ends, hashes = (np.concatenate(x) if len(parts) > 1 else x[0] for x in zip(*parts))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts of an Arrow column: first row, bytes, and the texts' bounds in them.

    Null texts count as empty. A block has about ``BLOCK_BYTES`` bytes, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; a shorter, non-empty sequence is one run."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    out = hashes[: len(hashes) - n + 1]
    for k in range(1, n):
        out = mix(out * _BASE + hashes[k : len(hashes) - n + 1 + k])
    return out
