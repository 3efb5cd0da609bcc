"""Text and identifier expressions shared by the parsers: all native Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(c: Column) -> Column:
    """True for an empty or white-space-only string (Unicode white space)."""
    return F.regexp_like(F.coalesce(c, F.lit("")), F.lit(r"(?U)^\s*$"))


def extract_group(c: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``, or null when nothing matches."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def null_safe_equal(left_cols: list[Column], right_cols: list[Column]) -> Column:
    """Conjunction of null-safe equalities, pairwise over two lists of columns."""
    cond = None
    for lc, rc in zip(left_cols, right_cols, strict=True):
        term = lc.eqNullSafe(rc)
        cond = term if cond is None else cond & term
    return cond


def starts_with_hex(binary: Column, hex_prefix: str) -> Column:
    """True when a binary value starts with the bytes spelt by ``hex_prefix`` (upper-case hex)."""
    return F.startswith(F.hex(binary), F.lit(hex_prefix.upper()))
