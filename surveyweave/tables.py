"""Input tables of the survey archive: explicit schemas and a loader over a folder of Parquet files.

Every scan uses an explicit schema, so a file whose types drift fails loudly instead of silently
re-inferring, and Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    # Reference country list: three-letter code and English name.
    "country_codes": _schema(("COUNTRY_ID", S), ("COUNTRY_NAME_EN", S)),
    # The publisher's own country list.
    "publisher_countries": _schema(("DHS_CountryCode", S), ("CountryName", S), ("ISO3_CountryCode", S)),
    # One row per published data file.
    "datasets": _schema(
        ("SurveyNum", L), ("FileName", S), ("SurveyId", S), ("FileType", S),
        ("SurveyYearLabel", S), ("DHS_CountryCode", S), ("CountryName", S),
    ),
    # Saved download links, one per line.
    "download_links": _schema(("url", S)),
    # Data submissions citing their source in NOTE.
    "submissions": _schema(
        ("submission_id", L), ("indicator", S), ("ref_year", I), ("obs_value", D),
        ("NOTE", S), ("received_at", TimestampType()),
    ),
    # Hand matches of a cited year to a catalogue label.
    "overrides": _schema(("ISO", S), ("year", S), ("SurveyYearLabel", S)),
    # Recursive listing of the download and result folders.
    "file_listing": _schema(("path", S), ("length", L), ("modified_at", TimestampType()), ("head", BinaryType())),
    # The publisher's saved responses, one row per page.
    "publisher_responses": _schema(("response_id", L), ("endpoint", S), ("saved_at", TimestampType()), ("body", S)),
    # Variable labels of each decodable data file.
    "variable_labels": _schema(("source_file", S), ("var", S), ("label", S)),
    # Value labels of each decodable Stata file.
    "value_labels": _schema(("source_file", S), ("var", S), ("code", I), ("label", S)),
    # Decoded household member rows.
    "household_members": _schema(
        ("source_file", S), ("hhid", S), ("hv001", L), ("hv002", L), ("hvidx", L), ("hv005", L),
        ("hv104", I), ("hv105", I), ("hv009", I), ("hv025", I), ("hv101", I), ("hv106", I),
        ("hv270", I), ("hv271", L),
    ),
    # Decoded women's rows.
    "women_records": _schema(
        ("source_file", S), ("caseid", S), ("v001", L), ("v002", L), ("v003", L), ("v005", L),
        ("v012", I), ("v025", I), ("v106", I), ("v133", I), ("v190", I),
        ("v108", I), ("v155", I), ("v156", I),
    ),
    # Decoded men's rows.
    "men_records": _schema(
        ("source_file", S), ("mcaseid", S), ("mv001", L), ("mv002", L), ("mv003", L), ("mv005", L),
        ("mv012", I), ("mv025", I), ("mv106", I), ("mv133", I), ("mv190", I),
        ("mv108", I), ("mv155", I), ("mv156", I),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root/name.parquet`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class SurveyTables:
    """Lazy handles on the archive's tables in one folder; each scan is created once and reused."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def override(self, name: str, df: DataFrame) -> "SurveyTables":
        """Replace one table, e.g. to run the plan without hand overrides."""
        self._cache[name] = df
        return self
