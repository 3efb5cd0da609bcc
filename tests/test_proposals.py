"""Proposals for a person to review, the merge of edited sheets, the publisher's history and download folders.
All names, notes and responses are made up for the tests."""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyweave import jobs
from surveyweave.constants import SAS_SIGNATURE_HEX
from surveyweave.operators import history
from surveyweave.operators.names import suggest_country_names
from surveyweave.operators.pairing import best_assignment, pair_rounds_once
from surveyweave.streaming.reconciliation import run_reconciliation_streams
from surveyweave.tables import SCHEMAS, SurveyTables

SHEET = "year,country,ISO,SurveyYearLabel,DHS_CountryCode,CountryName,ISO3_CountryCode"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i)][1:]
    return row[-1]


def test_name_proposals_equal_all_pairs(spark):
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("aeiourst é") for _ in range(n)).title()
    countries = [(f"C{i:02}", word(rng.randrange(3, 14)) + rng.choice(["", " (Republic of)", ", United", "  "])) for i in range(60)]
    cited = ["", "X", "É", " MORVANYA", "morvania"]
    countries += [("MOR", "Morvania (Federal Republic of)"), ("XXX", "x")]
    for _ in range(150):
        name = list(rng.choice(countries)[1].split("(")[0])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "q", "é"])
        cited.append("".join(name))
    cited = sorted(set(cited))
    found = suggest_country_names(
        spark.createDataFrame([(c, i) for i, c in enumerate(cited)], "country string, n_submissions long"),
        spark.createDataFrame(countries, SCHEMAS["country_codes"]),
    ).collect()
    expected = []
    for i, name in enumerate(cited):
        plain = name.lower().strip()
        near = [(min(_distance(plain, n.lower().strip()) for n in (full, full.split("(")[0].split(",")[0])), code, full) for code, full in countries]
        near = sorted(x for x in near if 3 * x[0] <= len(plain))
        expected += [(name, code, full, d, rank, i) for rank, (d, code, full) in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100


def test_assignments_are_the_best_possible():
    rng = np.random.default_rng(4)
    for rows, columns in itertools.product(range(1, 6), repeat=2):
        for _ in range(8):
            gains = rng.integers(0, 4, (rows, columns)).astype(float)
            pairs = best_assignment(gains)
            assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)
            wide = gains if rows <= columns else gains.T
            best = max(sum(wide[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
            assert sum(gains[i, j] for i, j in pairs) == best and all(gains[i, j] > 0 for i, j in pairs)


def test_no_round_is_proposed_twice(spark):
    rows = [("A", "2015", "2015-16", 1), ("A", "2016", "2015-16", 1), ("A", "2016", "2016-17", 1), ("B", "2000", "2000-01", 1), ("B", "2001", "2000-01", 1)]
    pairs = pair_rounds_once(spark.createDataFrame(rows + rows[:1], "ISO string, year string, SurveyYearLabel string, overlap long")).collect()
    assert {(r.ISO, r.year, r.SurveyYearLabel, r.overlap, r.country_overlap) for r in pairs if r.ISO == "A"} == {
        ("A", "2015", "2015-16", 1, 2), ("A", "2016", "2016-17", 1, 2)}
    assert sorted((r.overlap, r.country_overlap) for r in pairs if r.ISO == "B") == [(0, 1), (1, 1)]


def test_published_files_are_followed_through_whole_snapshots(spark):
    def page(day, number, total, *files):
        records = [{"SurveyNum": 1, "FileName": name, "FileSize": size, "Extra": [1]} for name, size in files]
        return (day * 10 + number, "datasets", datetime(2020, 1, day), json.dumps({"Page": number, "TotalPages": total, "Data": records}))

    a, b, newer = ("a.zip", 1), ("B.ZIP", 1), ("A.ZIP", 2)
    rows = [
        page(1, 1, 2, a), page(1, 2, 2, b), page(2, 2, 2, newer), page(2, 1, 2), page(2, 1, 2),
        page(3, 1, 2, a),  # a page is missing
        page(4, 1, 1, a, b), page(5, 1, 2, b), page(5, 1, 1, b),  # pages disagree
        page(6, 1, 1, a), (70, "countries", datetime(2020, 1, 7), "{}"), (71, "datasets", datetime(2020, 1, 7), "<html>"),
        (72, "datasets", datetime(2020, 1, 6), page(6, 1, 1, b)[3][:-9]), (73, "datasets", None, None),
    ]
    pages = history.read_pages(spark.createDataFrame(rows, SCHEMAS["publisher_responses"]))
    found = history.publisher_file_history(pages).collect()
    assert sorted((r.FileName, r.FileSize, r.first_seen.day, r.last_seen.day, r.current, r.change) for r in found) == [
        ("A.ZIP", 1, 1, 1, False, "new"), ("A.ZIP", 1, 4, 6, True, "changed"), ("A.ZIP", 2, 2, 2, False, "changed"),
        ("B.ZIP", 1, 1, 1, False, "new"), ("B.ZIP", 1, 4, 4, False, "returned"),
    ]
    assert history.publisher_file_history(pages.limit(0)).isEmpty()


def test_a_download_folder_is_checked_by_first_bytes(spark, tmp_path):
    files = {
        "stata_files/VEL_2010/original_downloaded_zipfiles/VEL_2010_wo.zip": b"PK\x03\x04" + bytes(100),
        "stata_files/VEL_2010/original_downloaded_zipfiles/VEL_2010_men.zip": b"<!DOCTYPE html><p>Sign in",
        "stata_files/VEL_2010/VEL_2010_wo/microdata/Vé IR.dta": b"<stata_dta>" + bytes(5000),
        "stata_files/VEL_2010/VEL_2010_wo/documentation/readme.txt": b"x",
        "sas_files/VEL_2010/VEL_2010_wo/microdata/VEIR.SAS7BDAT": bytes.fromhex(SAS_SIGNATURE_HEX),
        "sas_files/VEL_2010/VEL_2010_wo/microdata/deep/er/VEMR.sas7bdat": b"",
        "sas_files/VEL_2010/VEL_2010_men/microdata/VEMR.sas7bdat": b"", "notes.dta": b"",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    (tmp_path / "sas_files" / "EMPTY_2000").mkdir()
    found = {r.path: (r.length, r.ok, r.reason) for r in jobs.check_download_tree(spark, str(tmp_path)).collect()}
    names = list(files)
    assert found == {
        names[0]: (104, True, None), names[1]: (25, False, "html_page"), names[2]: (5011, True, None), names[4]: (16, True, None),
        names[6]: (0, False, "bad_signature"),
    }


@pytest.mark.parametrize("first", ["submissions", "datasets", "download_links"])
def test_streamed_reconciliation_takes_sides_in_any_order(spark, small_root, tmp_path, first):
    tables = SurveyTables(spark, small_root)
    sources = {name: str(tmp_path / name) for name in ("submissions", "datasets", "download_links")}

    def arrive(name, part):
        rows = getattr(tables, name)
        rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(2)) == part).write.mode("append").parquet(sources[name])

    def run():
        return sorted(map(str, run_reconciliation_streams(spark, sources, tables.country_codes, tables.publisher_countries, str(tmp_path / "w")).collect()))

    for name in sources:
        arrive(name, 0)
    arrive(first, 1)
    partial = run()
    for name in sources:
        if name != first:
            arrive(name, 1)
    whole = run()
    assert whole == sorted(map(str, jobs.build_reconciliation(spark, small_root).collect())) != partial
    assert run() == whole
