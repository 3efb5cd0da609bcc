"""Surface statistics of whole texts, computed for blocks of Arrow text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.words import hash_words, run_hashes, text_blocks

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks")

_CLASSES = np.zeros((5, 256), dtype=np.int64)
_CLASSES[0] = 1
_CLASSES[0, [9, 10, 11, 12, 13, 32]] = 0
_CLASSES[0, 0x80:0xC0] = 0  # continuation bytes: a code point counts at its first byte
_CLASSES[1, list(b"#*$%&|<>")] = 1
_CLASSES[2, 65:91] = 1
_CLASSES[3, 48:58] = 1
_CLASSES[4, list(b"!\"'()+,-./:;=?@[\\]^_`{}~")] = 1


def repeated_words(hashes: np.ndarray, run: int = 3) -> int:
    """Words inside runs of ``run`` words that occur at least twice."""
    if len(hashes) <= run:
        return 0
    _, where, counts = np.unique(run_hashes(hashes, run), return_inverse=True, return_counts=True)
    repeated = counts[where] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(run):
        covered[k : k + len(repeated)] |= repeated
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros((len(COUNTS), batch.num_rows), dtype=np.int64)
        for row, data, offsets in text_blocks(batch.column("text")):
            words = hash_words(data, offsets)
            to = slice(row, row + len(offsets) - 1)
            out[0, to] = np.diff(words.bounds)
            for k, column in enumerate((1, 2, 5, 6, 7)):
                sums = np.concatenate(([0], np.cumsum(_CLASSES[k][data])))
                out[column, to] = np.diff(sums[offsets])
            for i in range(len(offsets) - 1):
                out[3, row + i] = _repeated_lines(data[offsets[i] : offsets[i + 1]].tobytes())
                out[4, row + i] = repeated_words(words.hashes[words.bounds[i] : words.bounds[i + 1]])
        rest = [batch.column(name) for name in batch.schema.names if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, out)], names=[*names, *COUNTS])


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with the counts of ``COUNTS`` for each text; a null text has no words.

    ``word_chars`` counts code points in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` words in
    three-word runs that occur twice or more. A column of ``keep`` may carry any name but these.
    """
    rows = docs.select(*keep, F.col("text"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(_statistics, ", ".join([*types, *(f"{c} long" for c in COUNTS)]))
