"""Rule-driven outlier trimming.

A rule bounds one column by percentiles of that same column, computed over the
whole input before any other filter.  Every bound is strict, so every value
tied with a bound is removed, and a rule says whether a NULL value passes.
A row is kept only when it passes every rule.

The thresholds are computed once (see :mod:`listinglens.operators.quantiles`)
and enter the plan as literals, so the trim is a single ``where`` that Catalyst
pushes into the Parquet scan, with no join against a thresholds relation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listinglens.operators.quantiles import (
    CONTINUOUS,
    DISCRETE,
    Quantile,
    approx_quantiles,
    exact_quantiles,
)

UPPER = "upper"
LOWER = "lower"


@dataclass(frozen=True)
class TrimRule:
    """Strict percentile bounds on one column.

    ``upper``/``lower`` are the percentiles of the bounds, or ``None`` for no
    bound on that side; ``method`` is ``"disc"`` or ``"cont"``; ``keep_null``
    says whether a NULL value passes the rule.
    """

    column: str
    upper: float | None = 0.99
    lower: float | None = None
    method: str = DISCRETE
    keep_null: bool = False

    def quantiles(self) -> list[Quantile]:
        out = []
        if self.upper is not None:
            out.append(Quantile(threshold_name(self, UPPER), self.column, self.upper, self.method))
        if self.lower is not None:
            out.append(Quantile(threshold_name(self, LOWER), self.column, self.lower, self.method))
        return out


def threshold_name(rule: TrimRule, side: str) -> str:
    return f"{rule.column}:{rule.method}:{side}"


# The four attribute rules of both reports: discrete 99th percentiles of area,
# rooms and balconies, and a discrete 1st-99th percentile band of ceiling
# height.  Unknown rooms, balconies and ceilings pass; an unknown area does not.
ATTRIBUTE_RULES = (
    TrimRule("total_area", upper=0.99),
    TrimRule("rooms", upper=0.99, keep_null=True),
    TrimRule("balcony", upper=0.99, keep_null=True),
    TrimRule("ceiling_height", upper=0.99, lower=0.01, keep_null=True),
)


def price_rule(method: str) -> TrimRule:
    """1st-99th percentile band of the unit price; a missing price fails."""
    return TrimRule("price_per_sqm", upper=0.99, lower=0.01, method=method)


def listing_rules(method: str) -> tuple[TrimRule, ...]:
    """All five rules of the listing trim with the given price method."""
    return ATTRIBUTE_RULES + (price_rule(method),)


RULES_CONT = listing_rules(CONTINUOUS)
RULES_DISC = listing_rules(DISCRETE)


def compute_thresholds(df: DataFrame, rules: Sequence[TrimRule], *, exact: bool = True, **kwargs: Any) -> dict[str, Any]:
    """All bounds the rules need, over every row of ``df``, keyed by :func:`threshold_name`."""
    quantiles: dict[str, Quantile] = {}
    for rule in rules:
        for q in rule.quantiles():
            quantiles[q.name] = q
    specs = list(quantiles.values())
    if exact:
        return exact_quantiles(df, specs, **kwargs)
    return approx_quantiles(df, specs, **kwargs)


def _typed_lit(value: Any, dtype: T.DataType) -> Column:
    return F.lit(value).cast(dtype) if value is None else F.lit(value)


def rule_passes(rule: TrimRule, thresholds: Mapping[str, Any], dtype: T.DataType | None = None) -> Column:
    """Three-valued pass condition of one rule; only TRUE keeps the row."""
    c = F.col(rule.column)
    dtype = dtype or T.DoubleType()
    cond = None
    if rule.upper is not None:
        cond = c < _typed_lit(thresholds[threshold_name(rule, UPPER)], dtype)
    if rule.lower is not None:
        low = c > _typed_lit(thresholds[threshold_name(rule, LOWER)], dtype)
        cond = low if cond is None else cond & low
    if cond is None:
        cond = F.lit(True)
    if rule.keep_null:
        cond = cond | c.isNull()
    return cond


def trim_predicate(df: DataFrame, rules: Sequence[TrimRule], thresholds: Mapping[str, Any]) -> Column:
    """Conjunction of all rules over the columns of ``df``."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return reduce(lambda a, b: a & b, [rule_passes(r, thresholds, dtypes[r.column]) for r in rules])


def trim_outliers(df: DataFrame, rules: Sequence[TrimRule], thresholds: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows of ``df`` that pass every rule; thresholds default to exact ones over ``df``."""
    if thresholds is None:
        thresholds = compute_thresholds(df, rules)
    return df.where(trim_predicate(df, rules, thresholds))


def failed(cond: Column) -> Column:
    """TRUE when a pass condition is not TRUE (FALSE or NULL)."""
    return ~F.coalesce(cond, F.lit(False))


def rule_failure_counts(df: DataFrame, rules: Sequence[TrimRule], thresholds: Mapping[str, Any], any_name: str = "any") -> DataFrame:
    """Rows failing each rule, plus a row ``any_name`` for rows failing at least one.

    One aggregation pass; ``n_flats`` is the number of input rows in every row.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    fails = [failed(rule_passes(r, thresholds, dtypes[r.column])) for r in rules]
    any_fail = reduce(lambda a, b: a | b, fails)
    counts = df.agg(
        *[F.count_if(f).alias(f"f{i}") for i, f in enumerate(fails)],
        F.count_if(any_fail).alias("f_any"),
        F.count(F.lit(1)).alias("n_flats"),
    )
    names = [r.column for r in rules] + [any_name]
    cols = [f"f{i}" for i in range(len(rules))] + ["f_any"]
    stacked = ", ".join(f"'{n}', {c}" for n, c in zip(names, cols))
    return counts.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, n_failed)", "n_flats").select(
        F.col("rule").cast("string"), F.col("n_failed").cast("bigint"), F.col("n_flats").cast("bigint")
    )
