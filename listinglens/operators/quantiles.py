"""Exact and approximate percentiles of whole columns by range counts.

Spark's exact ``percentile`` keeps every distinct value of a group in one task,
and ``percentile_approx`` merges one summary per task in one task.  Neither
suits a nearly unique column of a very large table, such as a unit price.

:func:`exact_quantiles` narrows each percentile down instead.  A pass cuts the
column into ranges and counts the values of each, with the least and the
greatest of them.  The running sum of the counts tells which range holds the
rank, and that range is the interval that the next pass cuts.  When its least
and greatest value are equal, that is the answer.

The first pass cuts by size, into ranges whose width grows with the values, so
it needs no look at the column beforehand and a few outliers cannot make its
ranges wide.  What it leaves is mostly small enough to count value by value in
the second pass; a larger interval is first cut into ranges of equal width.

Every pass is a grouped count that combines map-side, spreads over tasks by
range, and returns a bounded number of rows, whatever the table's size; all
percentiles share it.  Values outside the intervals drop out early.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISCRETE = "disc"
CONTINUOUS = "cont"


@dataclass(frozen=True)
class Quantile:
    """One requested percentile: output ``name``, source ``column``, ``p`` in [0, 1].

    ``method`` is ``"disc"`` for the value at 1-based rank ``ceil(p*n)`` (always
    a value of the column) or ``"cont"`` for linear interpolation at 1-based
    position ``1 + p*(n-1)``.  NULLs are ignored; the result is NULL for n = 0.
    """

    name: str
    column: str
    p: float
    method: str = DISCRETE

    def __post_init__(self) -> None:
        if not 0.0 <= self.p <= 1.0:
            raise ValueError(f"percentile {self.p} is outside [0, 1]")
        if self.method not in (DISCRETE, CONTINUOUS):
            raise ValueError(f"unknown percentile method {self.method!r}")


def discrete_rank(p: float, n: int) -> int:
    """1-based rank of the discrete percentile ``p`` among ``n`` values."""
    return min(max(math.ceil(p * n), 1), n)


def continuous_position(p: float, n: int) -> tuple[int, int, float]:
    """Neighbouring 1-based ranks and the interpolation weight of ``p``."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo + 1, math.ceil(pos) + 1, pos - lo


def interpolate(lo: float, hi: float, weight: float) -> float:
    """``lo + weight * (hi - lo)``, the interpolation of a continuous percentile."""
    return lo + weight * (hi - lo)


#: Ranges that a pass cuts an interval into, and values of an interval that are counted one by one.
RANGES = 4096
#: Ranges by size: so many for each factor e, up to this number on either side of zero.
RANGES_PER_FACTOR, LAST_RANGE = 1024, 32 * 1024


@dataclass
class _Interval:
    """Values of ``column`` from ``low`` to ``high``, among them rank ``rank``; ``below`` values lie under it."""

    column: str
    rank: int
    low: Any
    high: Any
    below: int
    count: int

    def narrow_to(self, ranges: Sequence[Row]) -> None:
        """Go on with the range that holds the rank; ``ranges`` are those of this interval, in ascending order."""
        for row in ranges:
            if self.below + row["n"] >= self.rank:
                self.low, self.high, self.count = row["low"], row["high"], row["n"]
                break
            self.below += row["n"]


def _size_number(value: Column) -> Column:
    """Number of the range by size that ``value`` lies in; never falls as ``value`` rises.  NaN sorts last."""
    value = value.cast("double")
    number = F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES_PER_FACTOR)
    return F.when(F.isnan(value), LAST_RANGE + 1).otherwise(F.greatest(F.lit(-LAST_RANGE), F.least(F.lit(LAST_RANGE), number)))


def _range_number(value: Column, low: float, high: float) -> Column:
    """Number of the range that ``value`` lies in; never falls as ``value`` rises.  NaN sorts last."""
    # An infinite or NaN end stands for the last finite double; halves keep the width finite.
    low, high = max(low, -sys.float_info.max), sys.float_info.max if math.isnan(high) else min(high, sys.float_info.max)
    part = (value.cast("double") / 2 - F.lit(low / 2)) / F.lit(high / 2 - low / 2)
    return (
        F.when(F.isnan(value.cast("double")), RANGES + 2)
        .when(part == math.inf, RANGES + 1)
        .when(part == -math.inf, -1)
        .otherwise(F.least(F.lit(RANGES), F.greatest(F.lit(0), F.floor(part * RANGES))).cast("int"))
    )


def _integer_range_number(value: Column, low: int, high: int) -> Column:
    """Like :func:`_range_number`, for integers whose ends may be equal as doubles."""
    above = (value.cast("decimal(20,0)") - F.lit(Decimal(low))).cast("double")
    return F.least(F.lit(RANGES), F.floor(above / F.lit(float(high - low)) * RANGES)).cast("int")


def _common_type(dtype: T.DataType) -> T.DataType:
    """Types whose values are exact as doubles share one pass; others are counted as they are."""
    exact_as_double = (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType)
    return T.DoubleType() if isinstance(dtype, exact_as_double) else dtype


def _python_value(v: Any, dtype: T.DataType) -> Any:
    if v is None:
        return None
    return int(v) if isinstance(dtype, T.IntegralType) else float(v)


def _counted(values: DataFrame, *keys: str) -> dict[int, list[Row]]:
    """The ranges of each first key in ascending order, each with its number of values, the least and the greatest."""
    counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranges: dict[int, list[Row]] = {}
    for row in sorted(counts.collect(), key=lambda row: tuple(row[k] for k in keys)):
        ranges.setdefault(row[keys[0]], []).append(row)
    return ranges


def _ranges_by_size(df: DataFrame, columns: Sequence[str], dtypes: dict[str, T.DataType]) -> dict[str, list[Row]]:
    """The first pass: the ranges by size of every column, NULLs left out."""
    out: dict[str, list[Row]] = {}
    for dtype in {dtypes[c] for c in columns}:
        alike = [c for c in columns if dtypes[c] == dtype]
        values = df.select(F.posexplode(F.array(*[F.col(c).cast(dtype) for c in alike])).alias("column", "value")).where("value IS NOT NULL")
        ranges = _counted(values.withColumn("range", _size_number(F.col("value"))), "column", "range")
        out |= {c: ranges.get(i, []) for i, c in enumerate(alike)}
    return out


def _narrow(df: DataFrame, intervals: list[_Interval], dtype: T.DataType, few: int) -> None:
    """One pass: replace each interval by the range of it that holds its rank.

    In intervals of at most ``few`` doubles, every value is a range of its own.
    """
    shared: dict[tuple, int] = {}
    for i in intervals:
        shared.setdefault((i.column, i.low, i.high, i.count), len(shared))
    inside, entries = [], []
    for (column, low, high, count), number in shared.items():
        value = F.col(column)
        if isinstance(dtype, T.LongType):
            number_in = _integer_range_number(value, low, high)
        elif isinstance(dtype, T.DoubleType) and count <= few:
            number_in = value
        else:
            number_in = _range_number(value, float(low), float(high))
        entry = F.struct(F.lit(number).alias("interval"), number_in.cast("double").alias("range"), value.cast(dtype).alias("value"))
        inside.append(value.between(F.lit(low), F.lit(high)))
        entries.append(F.when(inside[-1], entry))
    held = df.where(reduce(Column.__or__, inside)).select(F.inline(F.array(*entries))).where("interval IS NOT NULL")
    ranges = _counted(held, "interval", "range")
    for i in intervals:
        i.narrow_to(ranges[shared[i.column, i.low, i.high, i.count]])


def _quantiles(df: DataFrame, quantiles: Sequence[Quantile], share: float) -> dict[str, Any]:
    """Percentiles, or values of the same range as each once that range holds at most ``share`` of the column."""
    if not quantiles:
        return {}
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    columns = sorted({q.column for q in quantiles})
    for c in columns:
        if not isinstance(dtypes[c], T.NumericType):
            raise TypeError(f"column {c!r} is not numeric")
    common = {c: _common_type(dtypes[c]) for c in columns}
    if share:
        # A value that is only near the percentile depends on the cuts: previews keep equal widths from the start.
        first = df.agg(*[f(F.col(c)).alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
        ranges = {c: [Row(n=first[f"n{i}"], low=first[f"low{i}"], high=first[f"high{i}"])] for i, c in enumerate(columns)}
    else:
        ranges = _ranges_by_size(df, columns, common)
    counts = {c: sum(row["n"] for row in ranges[c]) for c in columns}

    def ranks_of(q: Quantile) -> tuple[int, int, float]:
        if q.method == DISCRETE:
            rank = discrete_rank(q.p, counts[q.column])
            return rank, rank, 0.0
        return continuous_position(q.p, counts[q.column])

    asked = [q for q in quantiles if counts[q.column]]
    found = {(q.column, rank): _Interval(q.column, rank, None, None, 0, counts[q.column]) for q in asked for rank in ranks_of(q)[:2]}
    for i in found.values():
        i.narrow_to(ranges[i.column])

    def is_open(i: _Interval) -> bool:
        return i.low != i.high and not math.isnan(i.low) and i.count > share * counts[i.column]

    while pending := [i for i in found.values() if is_open(i)]:
        dtype = common[pending[0].column]
        _narrow(df, [i for i in pending if common[i.column] == dtype], dtype, 0 if share else RANGES)

    out: dict[str, Any] = {q.name: None for q in quantiles}
    for q in asked:
        low, high, weight = ranks_of(q)
        if q.method == DISCRETE:
            out[q.name] = _python_value(found[q.column, low].high, dtypes[q.column])
        else:
            out[q.name] = interpolate(float(found[q.column, low].high), float(found[q.column, high].high), weight)
    return out


def exact_quantiles(df: DataFrame, quantiles: Sequence[Quantile]) -> dict[str, Any]:
    """Exact percentiles of numeric columns of ``df`` as ``{name: value}``.

    The result does not depend on row order or partitioning.  Stage ``df``
    first if it is expensive to recompute, since each pass scans it.
    """
    return _quantiles(df, quantiles, 0.0)


def approx_quantiles(df: DataFrame, quantiles: Sequence[Quantile], *, accuracy: int = 10_000) -> dict[str, Any]:
    """Percentiles of numeric columns within ``1 / accuracy`` of the column's rows.

    Each discrete value is one present in its column, at the wanted rank or
    above it by at most that share of the rows.
    """
    return _quantiles(df, quantiles, 1.0 / accuracy)


def discrete_median(column: str, p: float = 0.5) -> Column:
    """Grouped discrete percentile (the lower median by default), as an aggregate.

    Uses the built-in value-count map, which combines map-side; meant for
    columns with few distinct values per group, such as rooms, floors or
    balconies.  Returns DOUBLE; cast it back to the column type.
    """
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)")
