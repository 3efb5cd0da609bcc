"""Tables that are replaced as a whole, without ever touching what readers may be using.

Each write goes to a folder of its own. A log names the version that counts, and is appended only
after the write has finished: a version that died halfway is never read, and an empty one is.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version string, at bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> DataFrame:
        """The log: one row per finished write."""
        log = f"{self.path}/log"
        try:
            return self.spark.read.schema(_LOG).parquet(log)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return self.spark.createDataFrame([], _LOG)
            raise

    def read(self) -> DataFrame | None:
        """The latest finished version, or None before the first."""
        latest = self.versions().agg(F.max(F.struct("at", "version")).alias("v")).first()["v"]
        return None if latest is None else self.spark.read.parquet(f"{self.path}/data/{latest['version']}")

    def write(self, df: DataFrame) -> None:
        version = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/data/{version}")
        entry = self.spark.createDataFrame([(version, time.time_ns())], _LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
