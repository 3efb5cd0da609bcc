"""Parsing saved download links into the survey number and archive name they fetch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyweave.constants import ARCHIVE_NAME_PATTERN, SURVEY_NUMBER_PATTERN
from surveyweave.functions.text import extract_group


def survey_number(url: Column) -> Column:
    """Digits after the first 'surv_id=' that is followed by a digit, as bigint (null if absent)."""
    return extract_group(url, SURVEY_NUMBER_PATTERN).try_cast("bigint")


def archive_name(url: Column) -> Column:
    """The first 'Filename=<word chars><non-word>zip' without its prefix, upper-cased (case-sensitive match)."""
    return F.upper(extract_group(url, ARCHIVE_NAME_PATTERN))
