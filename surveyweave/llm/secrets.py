"""Secret scans through a trigram index.

Each rule is a regular expression. Its literal parts give a Boolean trigram query: alternatives of
trigrams that must all occur in a text that matches. Every block of texts gets an inverted index of
the trigrams that the rules ask for, postings are intersected, and only the candidates are searched
with the expression. A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.words import text_blocks

GAP = "\0"  # stands for any text between literal parts
VARIANTS = 64  # literal alternatives per rule; beyond it a part counts as any text


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    shortest: int = 0  # matches with a shorter ``group`` are dropped
    group: int = 0
    flags: int = re.ASCII


_FILL = r"""[\s\\"'>|#*,;]"""  # between the lines of a key: also quotes, comment marks, written-out line ends
# The key up to its END line; where that is missing, all base64 lines and the shorter one that ends them.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{_FILL}*+(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]++)*+"
    r"""(?:(?:[A-Za-z0-9+/=\s\\"'>|#*,;]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"""
    rf"|(?:{_FILL}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{_FILL}++[A-Za-z0-9+/=]++(?=[\x20\t]*(?:[\r\n\\\"']|$)))?)?"
)
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8, 2, re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),  # a whole run, as the match is greedy
    Rule("private_key", PRIVATE_KEY),
    Rule("repository", r"gh[opsur]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[0-9A-Za-z-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
SPANS = "array<struct<kind:string,start:int,stop:int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


def _variants(parts) -> set[str]:
    """The literal forms of a parsed expression, with ``GAP`` for whatever is not literal."""
    found = {""}
    for kind, value in parts:
        if kind is kinds.LITERAL:
            own = {chr(value)}
        elif kind is kinds.IN and len(value) <= 5 and all(k is kinds.LITERAL for k, _ in value):
            own = {chr(v) for _, v in value}
        elif kind is kinds.SUBPATTERN:
            own = _variants(value[3])
        elif kind is kinds.BRANCH:
            own = set().union(*map(_variants, value[1]))
        elif kind is kinds.MAX_REPEAT:
            least, most, inner = value
            own = {v + ("" if most == 1 else GAP) for v in _variants(inner)} if least or most == 1 else {GAP}
            own |= set() if least else {""}
        else:
            own = {GAP}
        joined = {a + b for a in found for b in own}
        found = joined if len(joined) <= VARIANTS else {a + GAP for a in found}
    return found


def trigram_query(pattern: str, flags: int = re.ASCII) -> list[frozenset[str]]:
    """Alternatives of lower-case ASCII trigrams, all of which a match holds; empty if nothing is mandatory."""
    parsed = parser.parse(pattern, flags)
    # Other letters count as any text. Without the ASCII flag, i, k and s may stand for some of them.
    unsure = re.compile(r"[^\x00-\x7f]" if parsed.state.flags & re.ASCII else r"[^\x00-\x7f]|[IKSiks]")
    queries = {
        frozenset(part[i : i + 3].lower() for part in unsure.sub(GAP, form).split(GAP) for i in range(len(part) - 2))
        for form in _variants(parsed)
    }
    return [] if frozenset() in queries else sorted((q for q in queries if not any(o < q for o in queries)), key=sorted)


class Scanner:
    """Finds the spans of all rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, rule.flags), trigram_query(rule.pattern, rule.flags)) for rule in rules]
        self.trigrams = sorted({t for _, _, query in self.rules for group in query for t in group})
        self._slots = np.zeros(1 << 24, dtype=np.min_scalar_type(len(self.trigrams)))
        for i, trigram in enumerate(self.trigrams, 1):
            a, b, c = trigram.encode("ascii")
            self._slots[a << 16 | b << 8 | c] = i
        self._fold = np.arange(256, dtype=np.int32)
        self._fold[65:91] += 32

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each trigram (from 1), which of the texts hold it."""
        held = np.zeros((len(self.trigrams) + 1, len(offsets) - 1), dtype=bool)
        folded = self._fold[data]
        slots = self._slots[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]] if len(data) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(slots)
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 2 < offsets[text + 1]
        held[slots[at[inside]], text[inside]] = True
        return held

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[str, int, int]]]:
        """Per text its (kind, start, stop), by start and then by the order of the rules."""
        held = self.postings(data, offsets)
        place = {trigram: i for i, trigram in enumerate(self.trigrams, 1)}
        texts: dict[int, str] = {}
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
        for order, (rule, expression, query) in enumerate(self.rules):
            if query:
                matches = np.logical_or.reduce([held[[place[t] for t in group]].all(axis=0) for group in query])
                candidates = np.flatnonzero(matches)
            else:
                candidates = range(len(found))
            for i in candidates:
                if i not in texts:
                    texts[i] = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8")
                for match in expression.finditer(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                        found[i].append((match.start(), order, match.end()))
        return [[(self.rules[k][0].kind, a, b) for a, k, b in sorted(own)] for own in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` with ``spans``: kind, first and last (exclusive) code point of each secret.

    A null or empty text has no spans. Matches of one rule never overlap, those of several may.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("_text")):
                part = batch.slice(row, len(offsets) - 1)
                spans = [[{"kind": k, "start": a, "stop": b} for k, a, b in own] for own in scanner.scan(data, offsets)]
                yield pa.RecordBatch.from_arrays([part.column("_row"), pa.array(spans, _SPAN)], names=["_row", "spans"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    rows = docs.select(row, F.col("text").alias("_text"))
    return rows.mapInArrow(scan, f"_row {rows.schema['_row'].dataType.simpleString()}, spans {SPANS}").select("_row.*", "spans")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of ``find_secrets`` with ``mark`` in place of every secret; overlapping ones share a mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("upto"))

    def step(state, span):
        text = F.substr(F.col("text"), state["upto"] + 1, F.greatest(span["start"] - state["upto"], F.lit(0)))
        return F.struct(
            F.when(span["start"] >= state["upto"], F.concat(state["done"], text, F.lit(mark)))
            .otherwise(state["done"]).alias("done"),
            F.greatest(state["upto"], span["stop"]).alias("upto"),
        )

    cleaned = F.aggregate("spans", start, step, lambda s: F.concat(s["done"], F.substr(F.col("text"), s["upto"] + 1)))
    return docs.withColumn("text", F.when(F.size("spans") > 0, cleaned).otherwise(F.col("text")))
