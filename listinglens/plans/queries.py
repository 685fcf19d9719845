"""One function per query, each taking a session and a data folder.

The data folder holds the ``flats``, ``advertisement``, ``city`` and
``settlement_type`` tables (``name.parquet`` or ``name/``).  Every function
reads the whole tables with declared types and returns a DataFrame; report
functions that are scheduled jobs also write their result as a table in a new
folder under the session's checkpoint folder (or warehouse, if none is set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.dates import in_years, month_number, removal_time
from listinglens.functions.labels import CITY_TYPE_ID, duration_bucket, month_label, region_label
from listinglens.functions.numeric import mean_2dp, mean_whole
from listinglens.operators.grouping import cast_columns, with_dense_rank, with_share
from listinglens.operators.outliers import (
    ATTRIBUTE_RULES,
    compute_thresholds,
    price_rule,
    threshold_name,
    trim_outliers,
)
from listinglens.operators.quantiles import CONTINUOUS, DISCRETE
from listinglens.plans import audits, codes, inventory, seasonality as season, segments
from listinglens.plans.cleaning import CLEAN_COLUMNS, ListingCleaner, attach_advertisement, listing_table
from listinglens.session import StagingArea, stage
from listinglens.sources.tables import ListingTables, distinct_advertisements, table_path

AREA_RULE, ROOMS_RULE, BALCONY_RULE, CEILING_RULE = ATTRIBUTE_RULES

# Output names of the attribute thresholds, and the rule and side each comes from.
ATTRIBUTE_LIMIT_COLUMNS = (
    ("total_area_limit", AREA_RULE, "upper", "double"),
    ("rooms_limit", ROOMS_RULE, "upper", "int"),
    ("balcony_limit", BALCONY_RULE, "upper", "int"),
    ("ceiling_height_limit_h", CEILING_RULE, "upper", "double"),
    ("ceiling_height_limit_l", CEILING_RULE, "lower", "double"),
)


def _tables(spark: SparkSession, data_dir: str) -> ListingTables:
    return ListingTables(spark, data_dir)


def _one_row(spark: SparkSession, values: list[tuple[str, object, str]]) -> DataFrame:
    """A one-row frame of computed scalars, each cast to its declared type."""
    return spark.range(1).select(*[F.lit(v).cast(t).alias(name) for name, v, t in values])


def _attribute_limit_row(spark: SparkSession, thresholds: dict) -> DataFrame:
    return _one_row(
        spark, [(name, thresholds[threshold_name(rule, side)], t) for name, rule, side, t in ATTRIBUTE_LIMIT_COLUMNS]
    )


def _price_limit_row(spark: SparkSession, thresholds: dict, method: str) -> DataFrame:
    rule = price_rule(method)
    return _one_row(
        spark,
        [
            ("price_per_sqm_limit_h", thresholds[threshold_name(rule, "upper")], "double"),
            ("price_per_sqm_limit_l", thresholds[threshold_name(rule, "lower")], "double"),
        ],
    )


# Sources


def scan_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flats table as stored, read with its declared types."""
    return _tables(spark, data_dir).flats()


def scan_advertisement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advertisement table as stored, repeated rows included."""
    return _tables(spark, data_dir).advertisement()


# Row-level operators


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square metre of every flat, NULL without a usable advertisement."""
    t = _tables(spark, data_dir)
    return listing_table(t.flats(), t.advertisement()).select("id", "price_per_sqm")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat with its advertisement's columns, NULL where it has none."""
    t = _tables(spark, data_dir)
    return attach_advertisement(t.flats(), t.advertisement(), "left")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats that have an advertisement, with its date, duration and price."""
    t = _tables(spark, data_dir)
    joined = attach_advertisement(t.flats(), t.advertisement(), "inner")
    return joined.select(
        "id", "city_id", "type_id", "total_area", "first_day_exposition", "days_exposition", "last_price"
    )


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats with their advertisement and their unit price, for flats that have one.

    The unit price is computed on the joined row, so the three relations
    (flats, advertisements, unit prices) meet in a single join on ``id``.
    """
    t = _tables(spark, data_dir)
    return listing_table(t.flats(), t.advertisement(), [c for c, _ in CLEAN_COLUMNS], how="inner")


def filter_city_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats whose settlement type is the city code, matched exactly."""
    flats = _tables(spark, data_dir).flats()
    return flats.where(F.col("type_id") == F.lit(CITY_TYPE_ID)).select("id", "city_id", "type_id")


def filter_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertisements published in 2015-2018, copies counted once."""
    # Copies are equal in every column, so the years can be chosen first, in the scan.
    ads = _tables(spark, data_dir).advertisement().where(in_years("first_day_exposition"))
    return distinct_advertisements(ads).select("id", "first_day_exposition", "days_exposition")


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region label of every flat: the core city against everything else."""
    flats = _tables(spark, data_dir).flats()
    return flats.select("id", "city_id", region_label("city_id").alias("region"))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-on-market bucket of every advertisement."""
    ads = distinct_advertisements(_tables(spark, data_dir).advertisement())
    return ads.select("id", "days_exposition", duration_bucket("days_exposition").alias("ads_duration"))


def removal_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal time of every advertisement: publication date plus its days, fractions included."""
    ads = distinct_advertisements(_tables(spark, data_dir).advertisement())
    return ads.select(
        "id", "first_day_exposition", "days_exposition", removal_time().alias("removed_at")
    )


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and removal month labels of every advertisement."""
    ads = distinct_advertisements(_tables(spark, data_dir).advertisement())
    return ads.select(
        "id",
        month_label(month_number("first_day_exposition")).alias("exposition_month"),
        month_label(month_number(removal_time())).alias("sale_month"),
    )


# Thresholds and trims


def attribute_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact discrete percentile thresholds of area, rooms, balconies and ceiling height."""
    flats = _tables(spark, data_dir).flats()
    return _attribute_limit_row(spark, compute_thresholds(flats, ATTRIBUTE_RULES))


def approx_attribute_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute thresholds from one approximate pass (rank error about n/10000)."""
    flats = _tables(spark, data_dir).flats()
    return _attribute_limit_row(spark, compute_thresholds(flats, ATTRIBUTE_RULES, exact=False))


def _price_limits(spark: SparkSession, data_dir: str, method: str, exact: bool = True) -> DataFrame:
    t = _tables(spark, data_dir)
    with StagingArea(spark, "price-limits") as area:
        prices = area.stage(listing_table(t.flats(), t.advertisement(), ["price_per_sqm"]), "prices")
        return _price_limit_row(spark, compute_thresholds(prices, [price_rule(method)], exact=exact), method)


def price_limits_cont(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated 1st and 99th percentiles of the unit price over all flats."""
    return _price_limits(spark, data_dir, CONTINUOUS)


def price_limits_disc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete 1st and 99th percentiles of the unit price over all flats."""
    return _price_limits(spark, data_dir, DISCRETE)


def approx_price_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit-price percentiles from one approximate pass."""
    return _price_limits(spark, data_dir, DISCRETE, exact=False)


def filter_area_below_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats strictly below the area threshold of the whole table; NULL areas dropped."""
    flats = _tables(spark, data_dir).flats().select("id", "total_area")
    return trim_outliers(flats, [AREA_RULE])


def filter_counts_below_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats under the room and balcony thresholds, unknown counts kept."""
    flats = _tables(spark, data_dir).flats().select("id", "rooms", "balcony")
    return trim_outliers(flats, [ROOMS_RULE, BALCONY_RULE])


def filter_ceiling_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats strictly inside the ceiling-height band, unknown heights kept."""
    flats = _tables(spark, data_dir).flats().select("id", "ceiling_height")
    return trim_outliers(flats, [CEILING_RULE])


def filter_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats strictly inside the interpolated unit-price band; no price, no row."""
    t = _tables(spark, data_dir)
    prices = stage(listing_table(t.flats(), t.advertisement(), ["id", "price_per_sqm"]), "prices")
    return trim_outliers(prices, [price_rule(CONTINUOUS)])


def _cleaner(spark: SparkSession, data_dir: str, *methods: str, exact: bool = True) -> ListingCleaner:
    t = _tables(spark, data_dir)
    return ListingCleaner(t.flats(), t.advertisement(), methods=methods or (CONTINUOUS, DISCRETE), exact=exact)


def trim_outliers_cont(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of flats passing all five rules with interpolated price bounds."""
    return _cleaner(spark, data_dir, CONTINUOUS).trimmed(CONTINUOUS).select("id")


def trim_outliers_disc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of flats passing all five rules with discrete price bounds."""
    return _cleaner(spark, data_dir, DISCRETE).trimmed(DISCRETE).select("id")


def trimmed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose id passed the interpolated trim, before the type and year scope.

    Equivalent to a semi-join of the listing table with the passing ids; the
    trim is evaluated on the listing rows themselves, so the ids never need a
    second join.
    """
    rows = _cleaner(spark, data_dir, CONTINUOUS).trimmed(CONTINUOUS)
    return rows.select(
        "id", "city_id", "type_id", "total_area", "first_day_exposition", "days_exposition", "last_price"
    )


def outlier_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flats each trim rule rejects, and how many the trim removes."""
    return audits.outlier_rule_counts(_cleaner(spark, data_dir, CONTINUOUS))


def trim_method_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats kept by exactly one of the two price trims."""
    return audits.trim_method_difference(_cleaner(spark, data_dir))


# Cleaned listings and their segments


def listing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and removal months of every cleaned listing."""
    return season.listing_months(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


def publication_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per publication month with mean unit price and area."""
    return season.publication_month_stats(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


def removal_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per removal month, plus the open listings."""
    return season.removal_month_stats(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


def removal_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per removal month number, the open listings as a NULL group."""
    return season.removal_month_counts(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


def month_stats_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and removal month statistics aligned on the month."""
    return season.join_month_stats(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


# Reports


# Findings


def seasonality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications and removals per year and calendar month, years kept apart."""
    return season.seasonality_by_year(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


# Audits and dashboard views


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertisements per publication year, showing the partial years."""
    return audits.dataset_coverage(_tables(spark, data_dir).advertisement())


def settlement_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed 2015-2018 listings per settlement type, before the city scope."""
    t = _tables(spark, data_dir)
    return audits.settlement_type_share(_cleaner(spark, data_dir, CONTINUOUS), t.settlement_type())


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per locality code with its name."""
    t = _tables(spark, data_dir)
    return audits.city_profile(_cleaner(spark, data_dir, CONTINUOUS).clean(CONTINUOUS), t.city())


def selector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per region, bucket, year and rooms, all labels selected."""
    return audits.selector_summary(_cleaner(spark, data_dir, CONTINUOUS).clean(CONTINUOUS))


# Grouped operators over the whole flats table


def flats_per_code_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats per (locality code, settlement type code), NULL as its own value."""
    flats = _tables(spark, data_dir).flats()
    return flats.groupBy("city_id", "type_id").agg(F.count("id").alias("n_flats"))


def approx_locality_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians per locality code (rank error about n/10000 per group)."""
    flats = _tables(spark, data_dir).flats()
    return flats.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_flats"),
        *[
            F.percentile_approx(src, 0.5, 10_000).cast("int").alias(name)
            for name, src in (
                ("median_rooms", "rooms"),
                ("median_floor", "floor"),
                ("median_floors_total", "floors_total"),
                ("median_balcony", "balcony"),
            )
        ],
    )


def locality_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal mean unit price and mean area per locality code over all flats."""
    t = _tables(spark, data_dir)
    listings = listing_table(t.flats(), t.advertisement(), ["city_id", "total_area", "price_per_sqm"])
    return listings.groupBy("city_id").agg(
        F.count("price_per_sqm").alias("n_priced"),
        mean_whole("price_per_sqm").alias("avg_price_per_sqm"),
        mean_2dp("total_area").alias("avg_total_area"),
    )


def room_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each room count among the flats of its region."""
    flats = _tables(spark, data_dir).flats().withColumn("region", region_label("city_id"))
    counts = flats.groupBy("region", "rooms").agg(F.count(F.lit(1)).alias("n_flats"))
    out = with_share(counts, "n_flats", "rooms_part", within=["region"])
    return cast_columns(out, (("region", "string"), ("rooms", "int"), ("n_flats", "bigint"), ("rooms_part", "double")))


def publication_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all advertisements published in each calendar month."""
    ads = distinct_advertisements(_tables(spark, data_dir).advertisement())
    counts = (
        ads.where(F.col("first_day_exposition").isNotNull())
        .groupBy(month_number("first_day_exposition").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("ads_amount"))
    )
    out = with_share(counts, "ads_amount", "ads_part")
    return cast_columns(out, (("month_number", "int"), ("ads_amount", "bigint"), ("ads_part", "double")))


def locality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localities ranked by their number of flats, dense ranking."""
    flats = _tables(spark, data_dir).flats()
    counts = flats.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_flats"))
    return cast_columns(
        with_dense_rank(counts, "n_flats", "city_rank"),
        (("city_id", "string"), ("n_flats", "bigint"), ("city_rank", "bigint")),
    )


# Market questions beyond the two reports


def market_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published, removed and open listings per region and month."""
    t = _tables(spark, data_dir)
    return inventory.market_inventory(t.flats(), t.advertisement())


def attractive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each combination of price, size and room count leaves the market, per region."""
    return segments.attractive_segments(_cleaner(spark, data_dir, CONTINUOUS).clean(CONTINUOUS))


def seasonal_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price of each month against the year and against like listings."""
    return season.seasonal_price_level(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))


def mean_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per removal month in double precision against the exact ones."""
    return season.mean_drift(_cleaner(spark, data_dir, DISCRETE).clean(DISCRETE))
