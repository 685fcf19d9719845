"""Listing-level table and the outlier cleaning both reports start from.

Plan shape, per run:

1. ``flats`` left-joined once to the de-duplicated advertisements on ``id``
   (one shuffle of each side, the de-duplication and the join sharing the
   advertisement's partitioning), plus the unit price.  Only the columns the
   reports use are kept, and the result is staged (written once under the
   checkpoint folder and read back), because the percentile passes and the
   trim all read it.  The staged scan is split across many tasks, reads only
   the columns a pass needs and takes the trim as pushed-down filters.  On
   inputs of a few megabytes this costs about as much as re-running the
   join per pass; on large inputs it saves a shuffle of both tables per pass.
2. The thresholds of both price methods, computed together over every flat
   by :func:`listinglens.operators.quantiles.exact_quantiles`.
3. The trim, the city-type scope and the publication-year scope as literal
   bounds: one ``where`` on the staged table, or, when staging is turned
   off, filters on each input before the join.

A flat with no advertisement has no unit price, so it counts towards the
attribute thresholds but never passes the price rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.functions.dates import REPORT_YEARS, in_years
from listinglens.functions.labels import CITY_TYPE_ID
from listinglens.functions.numeric import unit_price
from listinglens.operators.outliers import (
    ATTRIBUTE_RULES,
    TrimRule,
    compute_thresholds,
    price_rule,
    trim_predicate,
)
from listinglens.operators.quantiles import CONTINUOUS, DISCRETE
from listinglens.session import StagingArea
from listinglens.sources.tables import distinct_advertisements

# Columns of a cleaned listing, in output order.
CLEAN_COLUMNS = (
    ("id", "bigint"),
    ("city_id", "string"),
    ("type_id", "string"),
    ("total_area", "double"),
    ("rooms", "int"),
    ("ceiling_height", "double"),
    ("floors_total", "int"),
    ("floor", "int"),
    ("balcony", "int"),
    ("first_day_exposition", "date"),
    ("days_exposition", "double"),
    ("last_price", "double"),
    ("price_per_sqm", "double"),
)

PRICE_METHODS = (CONTINUOUS, DISCRETE)


def attach_advertisement(flats: DataFrame, advertisement: DataFrame, how: str = "left") -> DataFrame:
    """Flats with their advertisement's columns; copies of an advertisement count once.

    The join is a sort-merge join on ``id``.  The de-duplication has already
    hash-partitioned the advertisements on ``id``, so only ``flats`` is
    shuffled, and the joined rows come out spread over the shuffle
    partitions for the percentile passes and the trim.  Broadcasting the
    advertisements instead would ship a relation as large as the flats to
    every executor after shuffling it anyway.
    """
    return flats.join(distinct_advertisements(advertisement).hint("merge"), "id", how)


def listing_table(
    flats: DataFrame, advertisement: DataFrame, columns: Sequence[str] | None = None, how: str = "left"
) -> DataFrame:
    """One row per flat with its advertisement (NULL where none) and ``price_per_sqm``."""
    joined = attach_advertisement(flats, advertisement, how).withColumn("price_per_sqm", unit_price())
    if columns is not None:
        joined = joined.select(*columns)
    return joined


def scope_predicate(type_id: str | None = CITY_TYPE_ID, years: Sequence[int] | None = REPORT_YEARS):
    """The report scope: one settlement type, matched exactly, and publication years."""
    cond = F.lit(True)
    if type_id is not None:
        cond = cond & (F.col("type_id") == F.lit(type_id))
    if years is not None:
        cond = cond & in_years("first_day_exposition", years)
    return cond


class ListingCleaner:
    """Stages the listing table once and trims it with either price method.

    ``exact=False`` computes the thresholds with one approximate pass instead
    of the exact selection, for previews of very large inputs.
    ``staged=False`` skips staging: every pass then re-runs the join, and the
    cleaned rows are filtered on each input before the join instead.
    """

    def __init__(
        self,
        flats: DataFrame,
        advertisement: DataFrame,
        *,
        exact: bool = True,
        attribute_rules: Sequence[TrimRule] = ATTRIBUTE_RULES,
        methods: Sequence[str] = PRICE_METHODS,
        staged: bool = True,
    ):
        cols = [c for c, _ in CLEAN_COLUMNS]
        table = listing_table(flats, advertisement, cols)
        self.staged = staged
        self.flats = flats
        self.advertisement = advertisement
        self.area = StagingArea(flats.sparkSession, "listings")
        self.listings = self.area.stage(table, "listings") if staged else table
        self.exact = exact
        self.attribute_rules = tuple(attribute_rules)
        self.methods = tuple(methods)
        self._thresholds: dict[str, Any] | None = None

    def close(self) -> None:
        """Delete the staged listing table; do this once the results that read it are written."""
        self.area.close()

    def rules(self, method: str) -> tuple[TrimRule, ...]:
        return self.attribute_rules + (price_rule(method),)

    def thresholds(self) -> dict[str, Any]:
        """Every bound of every configured price method, computed in shared passes."""
        if self._thresholds is None:
            rules: dict[str, TrimRule] = {}
            for m in self.methods:
                for r in self.rules(m):
                    rules[f"{r.column}:{r.method}"] = r
            self._thresholds = compute_thresholds(self.listings, list(rules.values()), exact=self.exact)
        return self._thresholds

    def passes(self, method: str):
        """Pass condition of the full trim with ``method`` price bounds."""
        return trim_predicate(self.listings, self.rules(method), self.thresholds())

    def _filtered(self, method: str, type_id: str | None, years: Sequence[int] | None) -> DataFrame:
        """Trimmed, scoped listings with every filter placed before the join.

        Attribute rules and the type scope filter ``flats``; the year scope
        filters the advertisements before their copies are dropped, which is
        exact because copies share every value; the price band follows the
        join.  Each filter reaches its Parquet scan.
        """
        th = self.thresholds()
        flats = self.flats.where(trim_predicate(self.flats, self.attribute_rules, th) & scope_predicate(type_id, None))
        ads = self.advertisement.where(scope_predicate(None, years) & F.col("last_price").isNotNull())
        joined = listing_table(flats, ads, [c for c, _ in CLEAN_COLUMNS], how="inner")
        return joined.where(trim_predicate(joined, [price_rule(method)], th))

    def trimmed(self, method: str) -> DataFrame:
        """Listings passing all five rules, whatever their type or date."""
        if self.staged:
            return self.listings.where(self.passes(method))
        return self._filtered(method, None, None)

    def clean(self, method: str, type_id: str | None = CITY_TYPE_ID, years: Sequence[int] | None = REPORT_YEARS) -> DataFrame:
        """Trimmed listings in the report scope, with the cleaned-listing columns."""
        if self.staged:
            rows = self.listings.where(self.passes(method) & scope_predicate(type_id, years))
        else:
            rows = self._filtered(method, type_id, years)
        return rows.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS])


def clean_listings(
    flats: DataFrame,
    advertisement: DataFrame,
    method: str = CONTINUOUS,
    type_id: str | None = CITY_TYPE_ID,
    years: Sequence[int] | None = REPORT_YEARS,
    *,
    exact: bool = True,
) -> DataFrame:
    """Joined, priced, trimmed listings of one settlement type and publication years."""
    return ListingCleaner(flats, advertisement, exact=exact, methods=(method,)).clean(method, type_id, years)
