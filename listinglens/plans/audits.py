"""Audits and dashboard views around the cleaning.

* ``dataset_coverage``: which publication years the export covers fully.
* ``outlier_rule_counts``: how many flats each trim rule rejects.
* ``trim_method_difference``: flats kept by only one of the two price methods.
* ``settlement_type_share``: how trimmed listings spread over settlement types
  before the city-only scope.
* ``city_profile``: cleaned listings per locality code, with its name.
* ``selector_summary``: the table behind the dashboard's filterable charts.

The dimension tables (localities, settlement types) are small and fixed; the
joins with them run after aggregation, so both sides hold one row per code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.functions.dates import REPORT_YEARS, in_years
from listinglens.functions.labels import duration_bucket, region_label
from listinglens.functions.numeric import mean_2dp, mean_whole
from listinglens.operators.grouping import cast_columns, with_share
from listinglens.operators.outliers import failed, rule_failure_counts
from listinglens.operators.quantiles import CONTINUOUS, DISCRETE
from listinglens.plans.cleaning import ListingCleaner
from listinglens.sources.tables import distinct_advertisements

COVERAGE_COLUMNS = (
    ("pub_year", "int"),
    ("ads_amount", "bigint"),
    ("first_day", "date"),
    ("last_day", "date"),
    ("open_amount", "bigint"),
)

DIFFERENCE_COLUMNS = (("id", "bigint"), ("kept_by", "string"), ("price_per_sqm", "double"))

TYPE_SHARE_COLUMNS = (("type_id", "string"), ("type", "string"), ("ads_amount", "bigint"), ("ads_part", "double"))

CITY_PROFILE_COLUMNS = (
    ("city_id", "string"),
    ("city", "string"),
    ("ads_amount", "bigint"),
    ("open_amount", "bigint"),
    ("avg_price_per_sqm", "bigint"),
    ("avg_total_area", "double"),
)

SELECTOR_COLUMNS = (
    ("region", "string"),
    ("ads_duration", "string"),
    ("pub_year", "int"),
    ("rooms", "int"),
    ("ads_amount", "bigint"),
    ("avg_price_per_sqm", "bigint"),
    ("avg_total_area", "double"),
)


def dataset_coverage(advertisement: DataFrame) -> DataFrame:
    """Advertisements per publication year, first and last day, and open listings."""
    ads = distinct_advertisements(advertisement).where(F.col("first_day_exposition").isNotNull())
    agg = ads.groupBy(F.year("first_day_exposition").alias("pub_year")).agg(
        F.count(F.lit(1)).alias("ads_amount"),
        F.min("first_day_exposition").alias("first_day"),
        F.max("first_day_exposition").alias("last_day"),
        F.count_if(F.col("days_exposition").isNull()).alias("open_amount"),
    )
    return cast_columns(agg, COVERAGE_COLUMNS)


def outlier_rule_counts(cleaner: ListingCleaner, method: str = CONTINUOUS) -> DataFrame:
    """Flats rejected by each rule of the trim, and by at least one (``any``)."""
    return rule_failure_counts(cleaner.listings, cleaner.rules(method), cleaner.thresholds())


def trim_method_difference(cleaner: ListingCleaner) -> DataFrame:
    """Flats kept by exactly one of the interpolated and discrete price trims.

    Both pass conditions are evaluated on the same staged rows in one scan,
    so no join of the two id sets is needed.
    """
    keep_cont = ~failed(cleaner.passes(CONTINUOUS))
    keep_disc = ~failed(cleaner.passes(DISCRETE))
    out = cleaner.listings.where(keep_cont != keep_disc).select(
        "id",
        F.when(keep_cont, F.lit("cont")).otherwise(F.lit("disc")).alias("kept_by"),
        "price_per_sqm",
    )
    return cast_columns(out, DIFFERENCE_COLUMNS)


def settlement_type_share(
    cleaner: ListingCleaner,
    settlement_type: DataFrame,
    method: str = CONTINUOUS,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Trimmed listings of the scoped years per settlement type, with its name and share."""
    listings = cleaner.trimmed(method).where(in_years("first_day_exposition", years))
    counts = listings.groupBy("type_id").agg(F.count("id").alias("ads_amount"))
    named = counts.join(settlement_type.select("type_id", "type"), "type_id", "left")
    return cast_columns(with_share(named, "ads_amount", "ads_part"), TYPE_SHARE_COLUMNS)


def city_profile(clean: DataFrame, city: DataFrame) -> DataFrame:
    """Cleaned listings per locality code with its stored name, open listings and means."""
    agg = clean.groupBy("city_id").agg(
        F.count("id").alias("ads_amount"),
        F.count_if(F.col("days_exposition").isNull()).alias("open_amount"),
        mean_whole("price_per_sqm").alias("avg_price_per_sqm"),
        mean_2dp("total_area").alias("avg_total_area"),
    )
    named = agg.join(city.select("city_id", "city"), "city_id", "left")
    return cast_columns(named, CITY_PROFILE_COLUMNS)


def selector_summary(
    clean: DataFrame,
    regions: Sequence[str] | None = None,
    durations: Sequence[str] | None = None,
) -> DataFrame:
    """Listings and means per (region, bucket, publication year, rooms) for the selected labels.

    ``regions`` and ``durations`` default to all labels; a listing is kept when
    both of its labels are selected.
    """
    labelled = clean.withColumns(
        {
            "region": region_label("city_id"),
            "ads_duration": duration_bucket("days_exposition"),
            "pub_year": F.year("first_day_exposition"),
        }
    )
    if regions is not None:
        labelled = labelled.where(F.col("region").isin(list(regions)))
    if durations is not None:
        labelled = labelled.where(F.col("ads_duration").isin(list(durations)))
    agg = labelled.groupBy("region", "ads_duration", "pub_year", "rooms").agg(
        F.count("id").alias("ads_amount"),
        mean_whole("price_per_sqm").alias("avg_price_per_sqm"),
        mean_2dp("total_area").alias("avg_total_area"),
    )
    return cast_columns(agg, SELECTOR_COLUMNS)
