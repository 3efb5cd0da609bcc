"""Command line: run a named job over a folder of tables and save its result.

    python -m surveyweave build_manifest /path/to/tables /path/to/out.parquet
    python -m surveyweave ingest /path/to/tables /shared/store      # Stata run, then SAS fallback

The session is taken from ``spark-submit`` (or a local one is made); results are written as Parquet
to a path that must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from surveyweave import jobs
from surveyweave.plans import ingest as ing
from surveyweave.plans.survey import SurveyPlan
from surveyweave.session import apply_recommended_conf
from surveyweave.tables import SurveyTables


def _job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="surveyweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names() + ["ingest"], help="job to run, or 'ingest' for a full run")
    parser.add_argument("tables", help="folder with one Parquet file per table")
    parser.add_argument("out", help="output Parquet path, or the store folder for 'ingest'")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"surveyweave-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job == "ingest":
        plan = SurveyPlan(SurveyTables(spark, args.tables))
        rows = ing.ingest_end_to_end(plan, ing.IngestStore(spark, args.out))
        print(f"linked folders written to {args.out}/results: {rows.select('FolderName').distinct().count()}")
        return
    getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
