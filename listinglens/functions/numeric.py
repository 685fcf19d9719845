"""Numeric expressions: unit price, exact decimal means, shares.

Means and shares are rounded half away from zero on exact decimals, never on
doubles, so that a mean of exactly x.xx5 rounds up and the result does not
depend on the order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for measures: 20 integer digits, 8 decimals.  Its sum
# widens to 38 digits, enough for 10^12 rows of prices below 10^10.
MEASURE_DECIMAL = "decimal(28,8)"
# Exact decimal used for counts in ratios.
COUNT_DECIMAL = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(price: str | Column = "last_price", area: str | Column = "total_area") -> Column:
    """Price per square metre in double precision; NULL for a NULL input or zero area."""
    return F.try_divide(_col(price).cast("double"), _col(area).cast("double"))


def decimal_mean(c: str | Column, scale: int) -> Column:
    """Mean of the non-NULL values, each taken as an exact decimal, rounded to ``scale``.

    Rounds half away from zero.  Returns a decimal; cast it to the output type.
    """
    return F.round(F.avg(_col(c).cast(MEASURE_DECIMAL)), scale)


def mean_whole(c: str | Column) -> Column:
    """Exact mean rounded to a whole number, as ``bigint``."""
    return decimal_mean(c, 0).cast("bigint")


def mean_2dp(c: str | Column) -> Column:
    """Exact mean rounded to two decimals, as ``double``."""
    return decimal_mean(c, 2).cast("double")


def share(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``part / whole`` as an exact decimal rounded half away from zero, as ``double``.

    29 of 200 gives 0.15, where rounding the double 0.145 would give 0.14.
    """
    return F.round(_col(part).cast(COUNT_DECIMAL) / _col(whole).cast(COUNT_DECIMAL), scale).cast("double")
