"""Parsing survey citations out of free-text submission notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyweave.constants import CITATION_PATTERN


def citation_match(note: Column, pattern: str = CITATION_PATTERN) -> Column:
    """The leading text of ``note`` matched by the citation pattern, or null.

    The pattern is a greedy, backtracking Java regex anchored at the start of the note, so
    ``'X DHS 2008-09'`` at the end of the text backtracks to ``'X DHS 2008-'``.
    """
    return F.regexp_substr(note, F.lit(pattern))


def citation_tokens(match: Column) -> Column:
    """The match without its closing character, split on single spaces (empty tokens kept)."""
    body = F.substring(match, F.lit(1), F.char_length(match) - 1)
    return F.split(body, " ", -1)


def citation_parts(note: Column, pattern: str = CITATION_PATTERN) -> dict[str, Column]:
    """Columns describing one note: ``tokens``, ``country`` (token 0) and ``year`` (token 2).

    ``tokens`` is null when the note does not cite; ``country``/``year`` are null when fewer than
    three tokens exist, which is what makes a citation a reject.
    """
    tokens = citation_tokens(citation_match(note, pattern))
    return {
        "tokens": tokens,
        "country": F.when(F.size(tokens) >= 3, F.get(tokens, 0)),
        "year": F.when(F.size(tokens) >= 3, F.get(tokens, 2)),
    }


def citation_status(note: Column, tokens: Column) -> tuple[Column, Column]:
    """(status, reason) of a note: 'cited', 'rejected' with a reason, or 'other_source'."""
    reason = (
        F.when(note.isNull(), F.lit("null_note"))
        .when(tokens.isNotNull() & (F.size(tokens) < 3), F.lit("short_citation"))
    )
    status = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(tokens.isNotNull(), F.lit("cited"))
        .otherwise(F.lit("other_source"))
    )
    return status, reason


def replace_aliases(country: Column, aliases: dict[str, str]) -> Column:
    """Replace names exactly equal to an alias key; every other name is kept."""
    if not aliases:
        return country
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, country), country)
