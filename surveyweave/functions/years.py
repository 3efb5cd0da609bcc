"""Year labels as spans of calendar years, so near-miss labels ('2016' vs '2015-16') can be compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"^([0-9]{4})\z"
_SHORT_SPAN = r"^([0-9]{4})-([0-9]{2})\z"
_LONG_SPAN = r"^([0-9]{4})-([0-9]{4})\z"


def year_span(label: Column) -> tuple[Column, Column]:
    """(start_year, end_year) as ints; both null for text that is not a year or span.

    'YYYY' is one year; 'YYYY-YY' ends at the first year not before the start whose last two digits
    are YY (so '1999-00' ends in 2000); 'YYYY-YYYY' is valid only when the end is not before the start.
    """
    y = F.regexp_extract(label, _YEAR, 1).try_cast("int")
    s1 = F.regexp_extract(label, _SHORT_SPAN, 1).try_cast("int")
    yy = F.regexp_extract(label, _SHORT_SPAN, 2).try_cast("int")
    short_end = s1 - F.pmod(s1, F.lit(100)) + yy
    short_end = F.when(short_end < s1, short_end + 100).otherwise(short_end)
    s2 = F.regexp_extract(label, _LONG_SPAN, 1).try_cast("int")
    e2 = F.regexp_extract(label, _LONG_SPAN, 2).try_cast("int")
    long_ok = s2.isNotNull() & (e2 >= s2)

    start = (
        F.when(y.isNotNull(), y)
        .when(s1.isNotNull(), s1)
        .when(long_ok, s2)
    )
    end = (
        F.when(y.isNotNull(), y)
        .when(s1.isNotNull(), short_end)
        .when(long_ok, e2)
    )
    return start.cast("int"), end.cast("int")
