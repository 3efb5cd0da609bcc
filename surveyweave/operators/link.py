"""Linking survey modules into person rows.

For every person key (survey, folder, cluster, household, line; a null part equals a null) the
result holds one row per combination of one household row, one women's row and one men's row,
a module without rows contributing nulls: ``max(a,1) * max(b,1) * max(c,1)`` rows for a key with
a, b and c rows. That is an N-way full outer join; it is planned as

    household FULL JOIN (women FULL JOIN men)

so the respondents, a fraction of the household members, are joined first and the large household
side is shuffled, sorted and joined once. Keys are encoded as non-null columns (value plus null flag),
so every join is a plain equi-join.

Hot keys: a key that yields more than ``hot_rows`` person rows is linked separately. The rows of its
largest module are spread over salt buckets and the other two modules' rows of the key are replicated
into every bucket, so the product is split over many tasks instead of one. The salt comes from a row's
content, so a task that runs again deals the same rows. Hot keys are found by exact counts, but only in
survey clusters that have enough rows for one: a cluster's counts are few, and no key has more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.constants import HOUSEHOLD, LINKED_COLUMNS, MEN, WOMEN
from surveyweave.operators.joins import save_table

KEY = ("SURVEY", "FolderName", "HV001", "HV002", "HVIDX")
NULLABLE_KEY = ("HV001", "HV002", "HVIDX")
MODULE_PAYLOAD = {
    HOUSEHOLD: ("HHID", "HV005"),
    WOMEN: ("CASEID", "V005", "V108", "V155", "V156"),
    MEN: ("MCASEID", "MV005", "MV108", "MV155", "MV156"),
}
_TAG = {HOUSEHOLD: "h", WOMEN: "w", MEN: "m"}

# Person rows of one key above which the key is split over several tasks.
DEFAULT_HOT_ROWS = 1_000_000


def _encoded_key_columns() -> list[str]:
    cols = ["SURVEY", "FolderName"]
    for c in NULLABLE_KEY:
        cols += [f"_k_{c}", f"_n_{c}"]
    return cols


JOIN_KEY = _encoded_key_columns()
CLUSTER_KEY = ["SURVEY", "FolderName", "_k_HV001", "_n_HV001"]


def _encode(df: DataFrame) -> DataFrame:
    """Replace nullable key parts by (value or 0, is-null flag): equal encodings iff null-safe equal."""
    enc = {}
    for c in NULLABLE_KEY:
        enc[f"_k_{c}"] = F.coalesce(F.col(c), F.lit(0).cast("bigint"))
        enc[f"_n_{c}"] = F.col(c).isNull()
    return df.withColumns(enc).drop(*NULLABLE_KEY)


def _decode(df: DataFrame) -> DataFrame:
    dec = {c: F.when(~F.col(f"_n_{c}"), F.col(f"_k_{c}")) for c in NULLABLE_KEY}
    return df.withColumns(dec)


def _module_sides(read: DataFrame, payloads: dict[str, tuple[str, ...]]) -> dict[str, DataFrame]:
    """Per-module rows with encoded keys."""
    return {m: _encode(read.where(F.col("module") == m).select(*KEY, *payload)) for m, payload in payloads.items()}


def _module_counts(sides: dict[str, DataFrame], by: list[str]) -> DataFrame:
    """Row count per module of each combination of the ``by`` columns (one partially aggregated shuffle)."""
    union = None
    for module, df in sides.items():
        part = df.select(*by, F.lit(_TAG[module]).alias("_t"))
        union = part if union is None else union.unionByName(part)
    return union.groupBy(*by).agg(
        *[F.count_if(F.col("_t") == t).alias(f"_c_{t}") for t in _TAG.values()]
    )


def _hot_keys(sides: dict[str, DataFrame], hot_rows: int) -> DataFrame:
    """Keys that yield more than ``hot_rows`` person rows, with their largest module and number of salt buckets."""
    counts = [F.greatest(F.col(f"_c_{t}"), F.lit(1)).cast("double") for t in _TAG.values()]
    biggest, product = F.greatest(*counts), counts[0] * counts[1] * counts[2]
    largest = F.when(counts[0] == biggest, HOUSEHOLD).when(counts[1] == biggest, WOMEN).otherwise(MEN)
    crowded = save_table(_module_counts(sides, CLUSTER_KEY).where(product > hot_rows).select(*CLUSTER_KEY), "crowded-clusters")
    if crowded.isEmpty():
        return crowded
    within = {m: df.join(crowded, CLUSTER_KEY, "left_semi") for m, df in sides.items()}
    return save_table(_module_counts(within, JOIN_KEY).where(product > hot_rows).select(
        *JOIN_KEY, F.least(F.ceil(product / hot_rows), biggest).cast("long").alias("_buckets"), largest.alias("_largest")
    ), "hot-keys")


def _combine(sides: list[DataFrame]) -> DataFrame:
    """Every combination of the sides' rows of a key; a side without rows of it gives nulls."""
    return reduce(lambda joined, side: side.join(joined, JOIN_KEY, "full"), reversed(sides))


def _chain(driver: DataFrame, sides: list[DataFrame], on: list[str]) -> DataFrame:
    out = driver
    for side in sides:
        out = out.join(side, on, "left")
    return out


def _salted(side: DataFrame, hot: DataFrame) -> DataFrame:
    """Rows of hot keys with a salt; repeated rows are counted first, so they spread like others."""
    rows = side.groupBy(*side.columns).agg(F.count("*").alias("_n")).join(hot, JOIN_KEY)
    payload = [c for c in side.columns if c not in JOIN_KEY]
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).select(
        *side.columns, F.pmod(F.xxhash64(F.lit(0), *payload) + F.col("_copy"), "_buckets").alias("_salt")
    )


def link_modules(read: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS,
                 payloads: dict[str, tuple[str, ...]] = MODULE_PAYLOAD,
                 columns: tuple[str, ...] = LINKED_COLUMNS) -> DataFrame:
    """Person rows of module rows of one format (the output of ``read_modules``); see module doc.

    ``hot_rows`` None disables hot-key splitting. ``payloads`` names the columns that each module
    contributes, ``columns`` those of the result.
    """
    def _finish(df: DataFrame) -> DataFrame:
        return _decode(df).select(*columns)

    sides = _module_sides(read, payloads)
    hot = None if hot_rows is None else _hot_keys(sides, hot_rows)
    if hot is None or hot.isEmpty():
        return _finish(_combine(list(sides.values())))

    linked = _finish(_combine([df.join(hot, JOIN_KEY, "left_anti") for df in sides.values()]))
    for module in sides:
        own = hot.where(F.col("_largest") == module).drop("_largest")
        others = [
            df.join(own, JOIN_KEY)
            .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1)))
            .drop("_buckets")
            for m, df in sides.items() if m != module
        ]
        linked = linked.unionByName(_finish(_chain(_salted(sides[module], own), others, [*JOIN_KEY, "_salt"])))
    return linked


def expected_link_rows(a: int, b: int, c: int) -> int:
    """Rows a key with a, b and c module rows yields."""
    return max(a, 1) * max(b, 1) * max(c, 1)
