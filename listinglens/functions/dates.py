"""Date expressions: year scope, removal time and months."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication years both reports keep: the complete calendar years of the data.
REPORT_YEARS = (2015, 2016, 2017, 2018)



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_years(d: str | Column, years: Sequence[int] = REPORT_YEARS) -> Column:
    """True when date ``d`` falls in one of ``years``; NULL dates never pass.

    A run of consecutive years becomes one closed-open date range, which the
    Parquet scan can use to skip row groups; ``year(d) IN (...)`` cannot be
    pushed down.  Scattered years fall back to ``year(d) IN (...)``, still
    guarded by the enclosing range.
    """
    ys = sorted(set(int(y) for y in years))
    c = _col(d)
    lo = _dt.date(ys[0], 1, 1)
    hi = _dt.date(ys[-1] + 1, 1, 1)
    in_range = (c >= F.lit(lo)) & (c < F.lit(hi))
    if ys == list(range(ys[0], ys[-1] + 1)):
        return in_range
    return in_range & F.year(c).isin(ys)


def removal_time(start: str | Column = "first_day_exposition", days: str | Column = "days_exposition") -> Column:
    """Start date at midnight plus ``days`` times 24 hours, as ``timestamp_ntz``.

    Fractions of a day count to the microsecond and negative values go back in
    time.  The timestamp has no zone, so no daylight-saving shift applies.
    NULL when either input is NULL.
    """
    return _col(start).cast("timestamp_ntz") + _col(days).cast("double") * F.expr("INTERVAL '1' DAY")


def month_number(d: str | Column) -> Column:
    """Calendar month 1-12 of a date or timestamp."""
    return F.month(_col(d))
