"""Each job with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from surveyweave import jobs
from surveyweave.operators.sql import oracle_queries
from tests.conftest import assert_same_rows, data_dir, duck_views, rows_of_duck, rows_of_spark

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def duck_small():
    return duck_views(data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, duck_small, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    expected_sql = ORACLES[name]
    expected = rows_of_duck(duck_small, expected_sql)
    cols = [c[0] for c in duck_small.sql(expected_sql).description]
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df), expected, name)


@pytest.mark.parametrize("name", ["build_manifest", "read_modules", "link_modules", "validate_submissions",
                                  "citation_activity", "file_status"])
def test_job_matches_oracle_at_larger_scale(spark, name):
    root = data_dir("sf0.01")
    con = duck_views(root)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, ORACLES[name]), name)


@pytest.fixture(scope="module")
def duck_odd():
    return duck_views(data_dir("sf0.001").replace("sf0.001", "odd"))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle_on_odd_rows(spark, duck_odd, name):
    root = data_dir("sf0.001").replace("sf0.001", "odd")
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_odd, ORACLES[name]), name)


def test_approx_persons_within_tolerance(spark, duck_small):
    approx = {r.SURVEY: r.persons for r in jobs.approx_persons_per_survey(spark, data_dir("sf0.001")).collect()}
    exact_sql = ORACLES["read_modules"].replace(
        "SELECT SURVEY, FolderName, format, module, source_file, HV001, HV002, HVIDX, HHID, CASEID, MCASEID, HV005, V005, MV005,\n"
        "       V108, V155, V156, MV108, MV155, MV156 FROM rm",
        "SELECT SURVEY, count(DISTINCT (HV001, HV002, HVIDX)) FROM rm GROUP BY SURVEY",
    )
    exact = dict(duck_small.sql(exact_sql).fetchall())
    assert set(approx) == set(exact)
    for survey, n in exact.items():
        assert abs(approx[survey] - n) <= 0.05 * n, survey
