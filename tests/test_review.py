"""From raw files to a manifest by way of an edited sheet, and the reports on planned rounds (all
values are made up for the tests)."""

from __future__ import annotations

import json

import pytest

from surveyweave.operators.reconcile import missed_citations
from surveyweave.operators.reports import literacy_trend
from surveyweave.tables import SCHEMAS

SUBMISSIONS = (
    "﻿,submission_id,indicator,ref_year,obs_value,NOTE,received_at\r\n"
    '0,1,lit,2010,0.5,"Velmora DHS 2010.\nSaid ""final"", twice",2020-01-01 00:00:00\r\n'
    "1,2,lit,2011,0.5,,2020-01-02 00:00:00\r\n"
)
LINKS = "".join(f"https://dl.example.net/get?Filename=VEIR{n}DT.zip&surv_id={n}\n" for n in (41, 42, 43)) + "\nnot a link\n"


def test_notes_name_a_round_whatever_their_case_and_spacing(spark):
    rounds = "SurveyYearLabel string, DHS_CountryCode string, CountryName string, ISO3_CountryCode string"
    gaps = spark.createDataFrame([(y, "NV", "N. Velmora", "NVE") for y in ("2010", "2014", "2016-17", "2018")], rounds)
    notes = ["North Velmora DHS 2010.", " north\n velmora  dhs 2010", "NORTH VELMORA DHS 2014-", "Old Name DHS 2016-17, p. 3",
             "See North Velmora DHS 2018", "North Velmora DHS 20180", None, ""]
    submissions = spark.createDataFrame(list(enumerate(notes)) + [(0, notes[0])], "submission_id long, NOTE string")
    codes = spark.createDataFrame([("NVE", "North  Velmora")], SCHEMAS["country_codes"])
    manifest = gaps.where("SurveyYearLabel = '2010'").union(gaps.where("SurveyYearLabel = '2010'"))
    found = missed_citations(gaps, manifest, submissions, codes, {"Old Name": "North  Velmora"}).collect()
    assert {(r.SurveyYearLabel, r.n_submissions, r.n_files) for r in found} == {("2010", 2, 2), ("2014", 1, 0), ("2016-17", 1, 0)}


def test_trend_has_errors_only_with_several_clusters(spark):
    def women(rows):
        blank = dict.fromkeys(SCHEMAS["women_records"].names)
        return spark.createDataFrame(
            [{**blank, "source_file": f, "caseid": str(i), "v001": c, "v005": 1_000_000, "v155": a} for i, (f, c, a) in enumerate(rows)],
            SCHEMAS["women_records"],
        )

    files = spark.createDataFrame([("a", "S1"), ("b", "S2"), ("c", "S3")], "_file string, SURVEY string")
    surveys = spark.createDataFrame([("S1", "VEL", "2000"), ("S2", "VEL", "2004-05"), ("S3", "VEL", "2010")], "SURVEY string, ISO string, label string")
    rows = [("a", 1, 2), ("a", 2, 0), ("b", 1, 2), ("b", 2, 2), ("b", 2, 0), ("b", 1, 9), ("c", 7, 1)]
    men = spark.createDataFrame([], SCHEMAS["men_records"])
    trend = {r.SURVEY: r for r in literacy_trend(women(rows), men, files, surveys).collect()}
    assert set(trend) == {"S2", "S3"}
    assert trend["S2"].previous == "S1" and trend["S2"].change == pytest.approx(2 / 3 - 1 / 2)
    # Clusters deviate by +-1/2 in the first survey and +-1/3 in the second.
    assert trend["S2"].std_error == pytest.approx((2 * (1 / 2) / 4 + 2 * (2 / 9) / 9) ** 0.5)
    assert trend["S3"].share == 1 and trend["S3"].std_error is None
