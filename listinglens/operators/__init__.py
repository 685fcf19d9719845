"""Generic DataFrame operators: percentiles, trimming, grouped profiles."""

from listinglens.operators.outliers import (
    ATTRIBUTE_RULES,
    RULES_CONT,
    RULES_DISC,
    TrimRule,
    compute_thresholds,
    listing_rules,
    price_rule,
    rule_failure_counts,
    rule_passes,
    threshold_name,
    trim_outliers,
    trim_predicate,
)
from listinglens.operators.quantiles import (
    CONTINUOUS,
    DISCRETE,
    Quantile,
    approx_quantiles,
    discrete_median,
    exact_quantiles,
)

__all__ = [
    "ATTRIBUTE_RULES",
    "CONTINUOUS",
    "DISCRETE",
    "RULES_CONT",
    "RULES_DISC",
    "Quantile",
    "TrimRule",
    "approx_quantiles",
    "compute_thresholds",
    "discrete_median",
    "exact_quantiles",
    "listing_rules",
    "price_rule",
    "rule_failure_counts",
    "rule_passes",
    "threshold_name",
    "trim_outliers",
    "trim_predicate",
]
