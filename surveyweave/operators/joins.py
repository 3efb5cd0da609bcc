"""Join helpers: saved intermediate tables and null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.functions.text import null_safe_equal


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the session's shared scratch root and read it back.

    Later steps (and any retry after a lost executor) read the saved rows instead of recomputing
    the upstream plan. Unlike an eager ``checkpoint()`` without caching, the plan runs only once.
    """
    from surveyweave.session import new_run_dir

    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Equi-join where a null key part equals a null; the right side's key columns are dropped.

    ``keys`` holds column names shared by both sides, or (left, right) name pairs. Output keeps the
    left key columns (for a full join, the coalesce of both sides).
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    r_alias = {rk: f"__r_{i}" for i, (_, rk) in enumerate(pairs)}
    right_renamed = right.withColumnsRenamed(r_alias)
    cond = null_safe_equal([left[lk] for lk, _ in pairs], [right_renamed[r_alias[rk]] for _, rk in pairs])
    joined = left.join(right_renamed, cond, how)
    if how in ("full", "fullouter", "full_outer", "right", "rightouter", "right_outer"):
        joined = joined.withColumns({lk: F.coalesce(F.col(lk), F.col(r_alias[rk])) for lk, rk in pairs})
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*r_alias.values())
