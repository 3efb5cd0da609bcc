"""Plan properties: laws that hold on the real tables, and shapes of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyweave import jobs
from surveyweave.constants import STATA
from surveyweave.operators import reconcile as rec
from surveyweave.operators import reports
from surveyweave.operators.catalogue import ROUND_COLUMNS
from surveyweave.operators.link import link_modules
from surveyweave.plans.survey import SurveyPlan
from surveyweave.tables import SCHEMAS, SurveyTables


@pytest.fixture(scope="module")
def plan(spark, small_root):
    return SurveyPlan(SurveyTables(spark, small_root))


def test_matched_rounds_and_gaps_partition_the_catalogue_rounds(plan):
    rounds = plan.rounds.select(*ROUND_COLUMNS)
    matched = rec.matched_rounds(plan.coverage, rounds, plan.t.overrides)
    gaps = plan.gaps
    assert matched.unionByName(gaps).exceptAll(rounds).count() == 0
    assert rounds.exceptAll(matched.unionByName(gaps)).count() == 0


def test_overrides_only_move_rounds_out_of_the_gaps(spark, small_root, plan):
    before = SurveyPlan(SurveyTables(spark, small_root), use_overrides=False).gaps
    assert plan.gaps.exceptAll(before).count() == 0


def test_linking_loses_no_person_key(plan):
    read = plan.read_modules((STATA,))
    key = ["SURVEY", "FolderName", "HV001", "HV002", "HVIDX"]
    linked = link_modules(read)
    assert read.select(*key).distinct().exceptAll(linked.select(*key).distinct()).count() == 0
    assert linked.select(*key).distinct().exceptAll(read.select(*key).distinct()).count() == 0


PLAN_JOBS = [
    "build_catalogue", "build_manifest", "validate_submissions", "citation_activity", "read_modules",
    "link_modules", "orphan_respondents", "survey_row_counts", "answer_frequencies", "codebook",
    "suggest_matches", "review_sheet", "coverage_by_country", "survey_inventory",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_have_no_cartesian_products_or_python(spark, small_root, name):
    plan_text = getattr(jobs, name)(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                   "MapInPandas", "FlatMapGroupsInPandas"):
        assert banned not in plan_text, f"{name}: {banned}"


def test_module_scans_read_only_needed_columns(spark, small_root):
    plan_text = jobs.read_modules(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    for unused in ("hv104", "hv271", "v012", "v133", "mv190"):
        assert unused not in plan_text


def test_literacy_shares_are_fractions(spark, small_root):
    shares = jobs.literacy_by_survey(spark, small_root)
    assert shares.where(F.col("literate_share").isNotNull() & ((F.col("literate_share") < 0) | (F.col("literate_share") > 1))).count() == 0


def test_households_are_counted_in_more_tasks_the_more_records_there_are(spark, monkeypatch):
    def table(name, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])

    monkeypatch.setattr(reports, "RECORDS_PER_TASK", 10, raising=False)
    member = {"source_file": "A.DTA", "hhid": "1", "hv002": 1}
    members = [{**member, "hv001": c, "hvidx": line} for c in range(20) for line in (1, 2, 2, None)]
    women = [{"source_file": "B.DTA", "caseid": "1", "v001": 3, "v002": 1, "v005": 1, "v155": 2}] * 2
    files = spark.createDataFrame(
        [(n, "stata", "F", "S", "AAA", "2014") for n in ("A.DTA", "B.DTA")],
        "name string, format string, FolderName string, SurveyId string, ISO3_CountryCode string, SurveyYearLabel string",
    )
    households = reports.household_literacy(
        table("household_members", members), table("women_records", women), table("men_records", []), files,
        spark.createDataFrame([("F", "stata")], "FolderName string, format string"),
    )
    assert {(r.cluster, r.n_members, r.n_answered, r.status) for r in households.collect()} == {
        (c, 3, int(c == 3), "reader" if c == 3 else "unknown") for c in range(20)
    }
    plan_text = households._jdf.queryExecution().executedPlan().toString()
    assert ", 9), REPARTITION_BY_NUM" in plan_text  # 80 records


def test_linking_needs_no_list_of_all_keys(plan):
    plan_text = link_modules(plan.read_modules((STATA,)), None)._jdf.queryExecution().executedPlan().toString()
    assert plan_text.count("SortMergeJoin") == 2
    # What is grouped are the value labels of the answers, for women and men, not the module rows.
    assert "HashAggregate(keys=[SURVEY" not in plan_text
