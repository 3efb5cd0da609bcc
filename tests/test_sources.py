"""Readers and writers on small files written by the tests (all values are made up for the tests)."""

from __future__ import annotations
from surveyweave.sources.listing import list_files


def test_list_files_reads_metadata(spark, tmp_path):
    (tmp_path / "A_2014" / "A_2014_hhm" / "microdata").mkdir(parents=True)
    (tmp_path / "A_2014" / "A_2014_hhm" / "microdata" / "AAHM1AFL.DTA").write_bytes(b"<stata_dta><header>")
    (tmp_path / "A_2014" / "readme.txt").write_bytes(b"hello")
    rows = {r.path.rsplit("/", 1)[-1]: r for r in list_files(spark, str(tmp_path)).collect()}
    assert set(rows) == {"AAHM1AFL.DTA", "readme.txt"}
    assert rows["readme.txt"].length == 5
