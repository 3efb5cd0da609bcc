"""Session helpers: a tuned builder for local runs and the shared scratch folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime partition coalescing, skew splits and
# broadcast conversion) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "surveyweave") -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session-level settings the jobs rely on (safe on an existing session)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for stores and lineage cuts: the session's checkpoint directory.

    On a cluster this must be a shared file system named by ``spark.checkpoint.dir``. Only a local
    session without one gets a private temporary folder, which is then also set as the checkpoint
    directory so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="surveyweave-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/surveyweave/{name}-{uuid.uuid4().hex[:12]}"
