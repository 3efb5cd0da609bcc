"""BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that occur side by side in no vocabulary token can never end up in one
token. Every such pair marks a certain cut: text falls into fragments that are encoded on their own
and whose tokens are simply joined. White space is such a cut, so each distinct piece between white
space is encoded once per worker.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

MEMO = 500_000  # pieces whose tokens a task remembers
ROWS = 512  # rows per output batch

_SETTLED = "\u0250"  # Latin letters below are alike in all Unicode versions
# Characters that str.split takes for white space and the tokenizer does not.
_SPLIT_ONLY = regex.compile("[\x1c-\x1f]")


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Pieces(dict):
    """What ``work`` makes of each piece, done when first asked for; up to ``size`` pieces are remembered."""

    def __init__(self, work: Callable[[str], object], size: int):
        super().__init__()
        self.work, self.size = work, size

    def __missing__(self, piece: str) -> object:
        found = self.work(piece)
        if len(self) >= self.size:
            self.clear()
        if len(piece) <= 64:
            self[piece] = found
        return found


class Encoder:
    """Encodes text as the tokenizer file describes it: added tokens, normalisation, split, merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splits = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = {step["type"] for step in spec["normalizer"]["normalizers"]}
        if model["type"] != "BPE" or splits[0]["type"] != "Split" or spec["decoder"] or not steps <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"{path} is not a word-end BPE tokenizer")
        self.vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Only the last fragment of a word carries the mark of a word's end.
        self._inner = BPE(self.vocabulary, merges, cache_capacity=0)
        self._last = BPE(self.vocabulary, merges, end_of_word_suffix=suffix, cache_capacity=0)
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (self.vocabulary | self.added).items()}
        self._added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self._words = regex.compile(splits[0]["pattern"]["Regex"])
        self._lower = "Lowercase" in steps
        # For later characters, what is a letter and how it composes depends on the Unicode version, so
        # the library decides.
        library = Tokenizer.from_file(path)
        self._normal, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._alphabet = dict(enumerate(byte_alphabet()))
        bare = (token.removesuffix(suffix) for token in self.vocabulary)
        self.joined = {token[i - 1 : i + 1] for token in bare for i in range(1, len(token))}
        self._pieces = _Pieces(self._piece, MEMO)
        self._lengths = _Pieces(self._length, 2 * MEMO)

    def fragments(self, word: str) -> list[str]:
        """A word, written in the byte alphabet, cut at every pair that no token holds."""
        joined = self.joined
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def _words_of(self, piece: str) -> Iterator[str]:
        """Words of a piece, written in the byte alphabet."""
        if piece > "" and max(piece) >= _SETTLED:
            return (word for word, _ in self._split(self._normal(piece)))
        piece = piece.lower() if self._lower else piece
        words = (piece,) if piece.isalpha() else self._words.findall(piece)
        return ((w if w.isascii() else w.encode("utf-8").decode("latin-1")).translate(self._alphabet) for w in words)

    def _tokens(self, piece: str) -> Iterator[list]:
        """Tokens of each fragment of a piece."""
        for word in self._words_of(piece):
            *before, last = self.fragments(word)
            for fragment in before:
                yield self._inner.tokenize(fragment)
            yield self._last.tokenize(last)

    def _piece(self, piece: str) -> tuple[bytes, str]:
        if piece in self.added:
            return array("I", [self.added[piece]]).tobytes(), piece
        ids = [token.id for tokens in self._tokens(piece) for token in tokens]
        return array("I", ids).tobytes(), " ".join([self.tokens[i] for i in ids])

    def _length(self, piece: str) -> int:
        return 1 if piece in self.added else sum(map(len, self._tokens(piece)))

    def _parts(self, text: str) -> Iterator[list[str]]:
        """Pieces between white space; an added token is a part by itself."""
        for part in self._added.split(text) if "<" in text else (text,):
            if part in self.added:
                yield [part]
            elif part:
                yield [part] if _SPLIT_ONLY.search(part) else part.split()

    def encode(self, text: str) -> tuple[bytes, str]:
        """Token ids as little-endian 32-bit integers, and the decoded text."""
        found = [own for pieces in self._parts(text) for own in map(self._pieces.__getitem__, pieces)]
        return b"".join(ids for ids, _ in found), " ".join(decoded for ids, decoded in found if ids)

    def length(self, text: str) -> int:
        """Number of tokens."""
        return sum(sum(map(self._lengths.__getitem__, pieces)) for pieces in self._parts(text))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """The encoder of a file, with the pieces that earlier tasks of this worker have encoded."""
    return Encoder(path)


def decode(encoder: Encoder, ids: bytes) -> str:
    """The text of packed token ids."""
    return " ".join(encoder.tokens[i] for i in array("I", ids))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, packed ``token_ids`` and ``decoded`` text of every row.

    ``tokenizer`` is the path of a tokenizer file that every machine can read. Null texts are
    encoded as empty ones, which have no tokens; repeated rows are encoded alike.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, decoded = zip(*(encoder.encode(text or "") for text in part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "token_ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded string")


def token_lengths(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``n_tokens`` of every row; a null text has none."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            lengths = [encoder.length(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(lengths, pa.int64())], names=[*keep, "n_tokens"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(measure, f"{kinds}, n_tokens long")
