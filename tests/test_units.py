"""Unit tests on small rows built here (country names are invented for the tests)."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surveyweave.constants import HOUSEHOLD, LINKED_COLUMNS, MEN, WOMEN
from surveyweave.functions.years import year_span
from surveyweave.operators import coverage as cov
from surveyweave.operators.catalogue import classify_links
from surveyweave.operators.codebook import CODEBOOK_COLUMNS, CodebookStore
from surveyweave.operators.link import expected_link_rows, link_modules
from surveyweave.plans.export import export_and_verify
from surveyweave.session import new_run_dir

SUB_SCHEMA = "submission_id bigint, indicator string, ref_year int, obs_value double, NOTE string, received_at timestamp"


@pytest.mark.parametrize(
    "note,country,year,status",
    [
        ("Velmora DHS 2014. Household survey", "Velmora", "2014", "cited"),
        ("Velmora DHS 2008-09.", "Velmora", "2008-09", "cited"),
        ("Velmora DHS 2016-2017, final", "Velmora", "2016-2017", "cited"),
        ("Rénuvia DHS 2010.", "Rénuvia", "2010", "cited"),
        ("Velmora DHS 2008-09", "Velmora", "2008", "cited"),
        ("Velmora DHS 2014. 15 years", "Velmora", "2014.", "cited"),
        ("Velmora  DHS 2014.", "Velmora", "DHS", "cited"),
        ("Velmora DHS 2014", None, None, "other_source"),
        ("North Velmora DHS 2010.", None, None, "other_source"),
        ("Timor-Velmora DHS 2016.", None, None, "other_source"),
        ("Velmora MICS 2011.", None, None, "other_source"),
        ("Velmora dhs 2011.", None, None, "other_source"),
        ("", None, None, "other_source"),
        ("Velmora\tDHS 2014.", None, None, "rejected"),
        (None, None, None, "rejected"),
    ],
)
def test_citation_rules(spark, note, country, year, status):
    df = spark.createDataFrame([(1, "x", 2000, None, note, None)], SUB_SCHEMA)
    row = cov.classify_submissions(df).first()
    assert (row["country"], row["year"], row["status"]) == (country, year, status)


def test_rejects_and_citations_are_disjoint(spark):
    notes = ["Velmora DHS 2014.", None, "Velmora\tDHS 2014.", "Velmora DHS 2014", "  Velmora DHS 2014."]
    df = spark.createDataFrame([(i, "x", 2000, None, n, None) for i, n in enumerate(notes)], SUB_SCHEMA)
    cited = {r.submission_id for r in cov.parse_citations(df).collect()}
    rejected = {r.submission_id: r.reason for r in cov.citation_rejects(df).collect()}
    assert cited == {0}
    assert rejected == {1: "null_note", 2: "short_citation"}


@pytest.mark.parametrize(
    "label,start,end",
    [("2014", 2014, 2014), ("2008-09", 2008, 2009), ("1999-00", 1999, 2000), ("2016-2017", 2016, 2017),
     ("2017-2016", None, None), ("2014.", None, None), ("DHS", None, None), (" 2014", None, None), (None, None, None)],
)
def test_year_spans(spark, label, start, end):
    s, e = year_span(F.col("label"))
    row = spark.createDataFrame([(label,)], "label string").select(s.alias("s"), e.alias("e")).first()
    assert (row["s"], row["e"]) == (start, end)


@pytest.mark.parametrize("label", ["2014\n", "2008-09\n", "2016-2017\n"])
def test_a_line_end_is_no_part_of_a_year(spark, label):
    start, end = year_span(F.lit(label))
    assert tuple(spark.range(1).select(start, end).first()) == (None, None)


def test_link_parsing_and_rejects_partition_non_blank_lines(spark):
    urls = [
        "https://dl.example.net/get?surv_id=12&Filename=ABHM1DT.zip&x=1",
        "https://dl.example.net/get?Filename=abwi2ADT.zip&surv_id=7",
        "https://dl.example.net/get?filename=ABHM1DT.zip&surv_id=12",
        "https://dl.example.net/get?Filename=ABHM1DT.ZIP&surv_id=12",
        "https://dl.example.net/get?Filename=ABHM1DT.zip",
        "   ", "",
    ]
    rows = classify_links(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    got = [(r.SurveyNum, r.FileName, r.reason) for r in rows]
    assert got == [
        (12, "ABHM1DT.ZIP", None), (7, "ABWI2ADT.ZIP", None), (12, None, "no_file_name"),
        (12, None, "no_file_name"), (None, "ABHM1DT.ZIP", "no_survey_number"),
    ]


def _module_rows(rng: random.Random):
    """Random module rows of two surveys with null line numbers, repeated keys and orphans."""
    rows = []
    for module in (HOUSEHOLD, WOMEN, MEN):
        for i in range(rng.randint(5, 25)):
            key = (rng.choice(["S1", "S2"]), rng.randint(1, 2), rng.randint(1, 2), rng.choice([1, 2, None]))
            rows.append((key[0], f"F_{key[0]}", "stata", module, f"{module[:3]}.DTA", key[1], key[2], key[3],
                         f"h{i}" if module == HOUSEHOLD else None,
                         f"w{i}" if module == WOMEN else None,
                         f"m{i}" if module == MEN else None,
                         i if module == HOUSEHOLD else None, i if module == WOMEN else None,
                         i if module == MEN else None,
                         *([str(i % 3)] * 3 if module == WOMEN else [None] * 3),
                         *([str(i % 4)] * 3 if module == MEN else [None] * 3)))
    return rows


READ_SCHEMA = (
    "SURVEY string, FolderName string, format string, module string, source_file string, HV001 bigint, "
    "HV002 bigint, HVIDX bigint, HHID string, CASEID string, MCASEID string, HV005 bigint, V005 bigint, "
    "MV005 bigint, V108 string, V155 string, V156 string, MV108 string, MV155 string, MV156 string"
)


def _brute_force_link(rows):
    by_key = {}
    for r in rows:
        key = (r[0], r[1], r[5], r[6], r[7])
        by_key.setdefault(key, {HOUSEHOLD: [], WOMEN: [], MEN: []})[r[3]].append(r)
    out = Counter()
    for (survey, folder, a, b, c), mods in by_key.items():
        hs = mods[HOUSEHOLD] or [None]
        ws = mods[WOMEN] or [None]
        ms = mods[MEN] or [None]
        assert len(hs) * len(ws) * len(ms) == expected_link_rows(len(mods[HOUSEHOLD]), len(mods[WOMEN]), len(mods[MEN]))
        for h, w, m in itertools.product(hs, ws, ms):
            out[(survey, a, b, c,
                 h[8] if h else None, w[9] if w else None, m[10] if m else None,
                 h[11] if h else None, w[12] if w else None, m[13] if m else None,
                 *(w[14:17] if w else (None,) * 3), *(m[17:20] if m else (None,) * 3), folder)] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("hot_rows", [None, 1_000_000, 1, 2])
def test_link_modules_equals_brute_force(spark, seed, hot_rows):
    rows = _module_rows(random.Random(seed))
    df = spark.createDataFrame(rows, READ_SCHEMA)
    linked = link_modules(df, hot_rows=hot_rows)
    assert linked.columns == list(LINKED_COLUMNS)
    assert Counter(tuple(r) for r in linked.collect()) == _brute_force_link(rows)


def test_a_hot_key_is_split_by_its_output(spark):
    """400 household and 300 women's rows of one person make 120,000 rows, in several tasks."""
    key = ("S1", "F", "stata")
    rows = [(*key, HOUSEHOLD, "h", 1, 1, 1, f"h{i % 100}", None, None, i % 100, *[None] * 8) for i in range(400)]
    rows += [(*key, WOMEN, "w", 1, 1, 1, None, f"w{i}", None, None, i, *[None] * 7) for i in range(300)]
    linked = link_modules(spark.createDataFrame(rows, READ_SCHEMA), hot_rows=10_000)
    pairs = linked.groupBy("HHID", "CASEID").count()
    assert pairs.where("count = 4").count() == pairs.count() == 100 * 300
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = link_modules(spark.createDataFrame(rows, READ_SCHEMA), hot_rows=10_000)
        assert tasks.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_link_modules_ignores_module_order(spark):
    rows = _module_rows(random.Random(9))
    a = link_modules(spark.createDataFrame(rows, READ_SCHEMA), hot_rows=None)
    b = link_modules(spark.createDataFrame(list(reversed(rows)), READ_SCHEMA), hot_rows=2)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_codebook_store_merge_is_idempotent_and_versioned(spark):
    store = CodebookStore(spark, new_run_dir(spark, "test-codebook"))
    schema = ", ".join(f"{c} string" for c in CODEBOOK_COLUMNS)
    first = spark.createDataFrame([("v108", "literacy", "S1", WOMEN, "AAA", "2014"),
                                   ("v108", "literacy", "S1", WOMEN, "AAA", "2014"),
                                   ("hv001", None, "S1", HOUSEHOLD, "AAA", "2014")], schema)
    second = spark.createDataFrame([("v108", "Literacy ", "S1", WOMEN, "AAA", "2014")], schema)
    assert store.merge(first).count() == 2
    assert store.merge(first).count() == 2
    assert store.table.versions().count() == 1
    assert store.merge(second).count() == 3
    assert store.merge(first.unionByName(second)).count() == 3
    assert store.table.versions().count() == 2


def test_codebook_store_survives_an_empty_first_merge_and_a_dead_write(spark):
    path = new_run_dir(spark, "test-codebook")
    schema = ", ".join(f"{c} string" for c in CODEBOOK_COLUMNS)
    store = CodebookStore(spark, path)
    assert store.merge(spark.createDataFrame([], schema)).count() == 0
    row = spark.createDataFrame([("v108", "literacy", "S1", WOMEN, "AAA", "2014")], schema)
    row.write.parquet(f"{path}/data/left-by-a-dead-job")
    assert store.read().count() == 0
    assert store.merge(row).count() == 1


def test_csv_export_round_trip_keeps_nulls_empties_and_text(spark):
    # Made-up values chosen to stress CSV quoting.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "2014"), ("", None, "1999-00"), ("line\nbreak", "Åland, é", None),
         ("  leading", "trailing  ", " both ")],
        "x string, y string, z string",
    )
    report = export_and_verify(spark, {"odd": df}, new_run_dir(spark, "test-export")).first()
    assert (report["n_written"], report["n_read"], report["equal"]) == (4, 4, True)
