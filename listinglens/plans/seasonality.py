"""Seasonality report: publications against removals per calendar month.

Months of all years are pooled.  The publication month is the month of the
publication date; the removal month is the month of the publication date at
midnight plus the days the listing was active, fractions of a day included,
even when that falls after the scoped years.  A listing still open has no
removal month.

Plan: one pass over the cleaned listings emits each listing twice, once under
its publication month and once under its removal month, and a single
aggregation on (side, month) computes both monthly profiles with map-side
combining.  The two sides (at most 13 rows each) are then put next to each other
by month number; months present on one side only, and the open listings, drop
out.  Shares and dense ranks are computed over what is left, so a window
without a partition key sees at most twelve rows.  Labels are added
last, from the month number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.functions.dates import month_number, removal_time
from listinglens.functions.labels import month_label
from listinglens.functions.numeric import MEASURE_DECIMAL, mean_2dp, mean_whole
from listinglens.operators.grouping import cast_columns, with_dense_rank, with_share

LISTING_MONTH_COLUMNS = (
    ("id", "bigint"),
    ("month_number_expos", "int"),
    ("exposition_month", "string"),
    ("sale_month", "string"),
    ("price_per_sqm", "double"),
    ("total_area", "double"),
)

PUBLICATION_COLUMNS = (
    ("month_number_expos", "int"),
    ("exposition_month", "string"),
    ("expos_ads_amount", "bigint"),
    ("expos_avg_price_per_sqm", "bigint"),
    ("expos_avg_total_area", "double"),
)

REMOVAL_COLUMNS = (
    ("sale_month", "string"),
    ("sale_ads_amount", "bigint"),
    ("sale_avg_price_per_sqm", "bigint"),
    ("sale_avg_total_area", "double"),
)

ALIGNED_COLUMNS = (
    ("exposition_month", "string"),
    ("expos_ads_amount", "bigint"),
    ("expos_avg_price_per_sqm", "bigint"),
    ("expos_avg_total_area", "double"),
    ("sale_ads_amount", "bigint"),
    ("sale_avg_price_per_sqm", "bigint"),
    ("sale_avg_total_area", "double"),
)

REPORT_COLUMNS = (
    ("exposition_month", "string"),
    ("expos_ads_amount", "bigint"),
    ("exposition_part", "double"),
    ("exposition_rank", "bigint"),
    ("sale_ads_amount", "bigint"),
    ("sale_part", "double"),
    ("sale_rank", "bigint"),
    ("expos_avg_price_per_sqm", "bigint"),
    ("expos_avg_total_area", "double"),
    ("sale_avg_price_per_sqm", "bigint"),
    ("sale_avg_total_area", "double"),
)

PUBLICATION = 0
REMOVAL = 1


def with_months(clean: DataFrame) -> DataFrame:
    """Add the publication month number and the removal month number (NULL while open)."""
    return clean.withColumns(
        {
            "month_number_expos": month_number("first_day_exposition"),
            "month_number_sale": month_number(removal_time("first_day_exposition", "days_exposition")),
        }
    )


def listing_months(clean: DataFrame) -> DataFrame:
    """Publication and removal month labels of every cleaned listing."""
    m = with_months(clean)
    out = m.withColumns(
        {
            "exposition_month": month_label("month_number_expos"),
            "sale_month": month_label("month_number_sale"),
        }
    )
    return cast_columns(out, LISTING_MONTH_COLUMNS)


def monthly_profiles(clean: DataFrame) -> DataFrame:
    """Count and means per (side, month number) for both sides in one aggregation.

    ``side`` is 0 for publications and 1 for removals; the removal side has a
    NULL month for listings still open.
    """
    m = with_months(clean)
    sides = F.array(
        F.struct(F.lit(PUBLICATION).alias("side"), F.col("month_number_expos").alias("month")),
        F.struct(F.lit(REMOVAL).alias("side"), F.col("month_number_sale").alias("month")),
    )
    rows = m.select(F.inline(sides), "id", "price_per_sqm", "total_area")
    return rows.groupBy("side", "month").agg(
        F.count("id").alias("ads_amount"),
        mean_whole("price_per_sqm").alias("avg_price_per_sqm"),
        mean_2dp("total_area").alias("avg_total_area"),
    )


def publication_month_stats(clean: DataFrame) -> DataFrame:
    """Listings, mean unit price and mean area per publication month."""
    m = with_months(clean)
    agg = m.groupBy("month_number_expos").agg(
        F.count("id").alias("expos_ads_amount"),
        mean_whole("price_per_sqm").alias("expos_avg_price_per_sqm"),
        mean_2dp("total_area").alias("expos_avg_total_area"),
    )
    out = agg.withColumn("exposition_month", month_label("month_number_expos"))
    return cast_columns(out, PUBLICATION_COLUMNS)


def removal_month_stats(clean: DataFrame) -> DataFrame:
    """Listings, mean unit price and mean area per removal month, plus a NULL group of open listings."""
    m = with_months(clean)
    agg = m.groupBy("month_number_sale").agg(
        F.count("id").alias("sale_ads_amount"),
        mean_whole("price_per_sqm").alias("sale_avg_price_per_sqm"),
        mean_2dp("total_area").alias("sale_avg_total_area"),
    )
    out = agg.withColumn("sale_month", month_label("month_number_sale"))
    return cast_columns(out, REMOVAL_COLUMNS)


def removal_month_counts(clean: DataFrame) -> DataFrame:
    """Listings per removal month number, the listings still open forming a NULL group.

    Grouping on a computed key that can be NULL keeps the open listings as
    one group of their own instead of dropping them.
    """
    counts = with_months(clean).groupBy("month_number_sale").agg(F.count("id").alias("sale_ads_amount"))
    return cast_columns(counts, (("month_number_sale", "int"), ("sale_ads_amount", "bigint")))


def aligned_months(clean: DataFrame) -> DataFrame:
    """Both monthly profiles side by side, for months present on both sides.

    The two profiles of a month are rows of one aggregation, so a second one over
    at most 25 rows puts them next to each other and the listings are read once.
    Keeps the month number for ordering.
    """
    measures = ("ads_amount", "avg_price_per_sqm", "avg_total_area")
    sides = ((PUBLICATION, "expos"), (REMOVAL, "sale"))
    columns = [F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{prefix}_{m}") for side, prefix in sides for m in measures]
    joined = monthly_profiles(clean).where("month IS NOT NULL").groupBy("month").agg(*columns)
    both = F.col("expos_ads_amount").isNotNull() & F.col("sale_ads_amount").isNotNull()
    return joined.where(both).withColumn("exposition_month", month_label("month"))


def join_month_stats(clean: DataFrame) -> DataFrame:
    """Aligned monthly profiles before shares and ranks are added."""
    return cast_columns(aligned_months(clean), ALIGNED_COLUMNS)


def seasonality(clean: DataFrame) -> DataFrame:
    """The report over cleaned listings, ordered by month number."""
    joined = aligned_months(clean)
    joined = with_share(joined, "expos_ads_amount", "exposition_part")
    joined = with_dense_rank(joined, "expos_ads_amount", "exposition_rank")
    joined = with_share(joined, "sale_ads_amount", "sale_part")
    joined = with_dense_rank(joined, "sale_ads_amount", "sale_rank")
    return cast_columns(joined, REPORT_COLUMNS + (("month", "int"),)).orderBy("month").drop("month")


YEARLY_COLUMNS = (
    ("side", "string"),
    ("year", "int"),
    ("month_number", "int"),
    ("month", "string"),
    ("ads_amount", "bigint"),
    ("ads_part", "double"),
    ("avg_price_per_sqm", "bigint"),
    ("avg_total_area", "double"),
)

# Side labels of the per-year view, as in the peak-month finding.
SIDE_NAMES = {PUBLICATION: "publication", REMOVAL: "removal"}


def side_name(side: str) -> Column:
    """The label of a side's number."""
    return F.when(F.col(side) == PUBLICATION, SIDE_NAMES[PUBLICATION]).otherwise(SIDE_NAMES[REMOVAL])


def seasonality_by_year(clean: DataFrame) -> DataFrame:
    """Publications and removals per year and calendar month, unpooled.

    The seasonality report pools all years, which can hide a trend or a
    partial year.  This view keeps the year: per side, year and month, the
    listing count, its share of that side's year, and the exact mean unit
    price and area.  A removal is dated by its removal time, so it can fall
    after the publication years; listings still open have no removal row.

    Plan: each listing is emitted once per side and a single aggregation on
    (side, year, month) combines map-side; the share window then runs over
    at most 24 rows per year.
    """
    removed = removal_time("first_day_exposition", "days_exposition")
    sides = F.array(
        F.struct(
            F.lit(PUBLICATION).alias("side_id"),
            F.year("first_day_exposition").alias("year"),
            month_number("first_day_exposition").alias("month_number"),
        ),
        F.struct(F.lit(REMOVAL).alias("side_id"), F.year(removed).alias("year"), month_number(removed).alias("month_number")),
    )
    rows = clean.select(F.inline(sides), "id", "price_per_sqm", "total_area").where(F.col("month_number").isNotNull())
    agg = rows.groupBy("side_id", "year", "month_number").agg(
        F.count("id").alias("ads_amount"),
        mean_whole("price_per_sqm").alias("avg_price_per_sqm"),
        mean_2dp("total_area").alias("avg_total_area"),
    )
    out = with_share(agg, "ads_amount", "ads_part", within=["side_id", "year"]).withColumns(
        {"side": side_name("side_id"), "month": month_label("month_number")}
    )
    return cast_columns(out, YEARLY_COLUMNS).orderBy("side", "year", "month_number")


LEVEL_COLUMNS = (("side", "string"), ("month", "string"), ("ads_amount", "bigint"), ("raw_level", "double"), ("like_level", "double"))
#: What listings must share to be compared with each other.
LIKE = ("side", "city_id", "rooms", "year")


def seasonal_price_level(clean: DataFrame) -> DataFrame:
    """Unit price of each month against the side's mean (``raw_level``) and against like listings (``like_level``).

    A dear month may only have had more flats in dear places.  Like listings share side,
    locality, room count and calendar year, NULL being a value like any other, so their mean
    takes that mix out.  Listings are read once and summed up per month and kind; the means
    then come from these sums, of which a kind has at most twelve.
    """
    removed = removal_time("first_day_exposition", "days_exposition")
    dates = ((PUBLICATION, F.col("first_day_exposition")), (REMOVAL, removed))
    sides = [F.struct(F.lit(side).alias("side"), F.year(at).alias("year"), month_number(at).alias("month_number")) for side, at in dates]
    rows = clean.select(F.inline(F.array(*sides)), "city_id", "rooms", F.col("price_per_sqm").cast(MEASURE_DECIMAL).alias("price"))
    cells = rows.where("month_number IS NOT NULL").groupBy(*LIKE, "month_number").agg(F.sum("price").cast("double").alias("price"), F.count("price").alias("n"))
    alike, whole_side = Window.partitionBy(*LIKE), Window.partitionBy("side")
    cells = cells.withColumn("like_price", F.sum("price").over(alike) / F.sum("n").over(alike))
    months = cells.groupBy("side", "month_number").agg(
        F.sum("n").alias("ads_amount"), F.sum("price").alias("price"), F.sum(F.col("price") / F.col("like_price")).alias("levels")
    )
    side_price = F.sum("price").over(whole_side) / F.sum("ads_amount").over(whole_side)
    out = months.withColumns({
        "raw_level": F.col("price") / F.col("ads_amount") / side_price,
        "like_level": F.col("levels") / F.col("ads_amount"),
        "month": month_label("month_number"),
        "side": side_name("side"),
    })
    return cast_columns(out, (*LEVEL_COLUMNS, ("month_number", "int"))).orderBy("side", "month_number").drop("month_number")


DRIFT_COLUMNS = (
    ("sale_month", "string"),
    ("sale_ads_amount", "bigint"),
    ("exact_price", "double"),
    ("float_price", "double"),
    ("price_drift", "double"),
    ("exact_area", "double"),
    ("float_area", "double"),
    ("area_drift", "double"),
    ("changes_report", "boolean"),
)


def mean_drift(clean: DataFrame) -> DataFrame:
    """Means per removal month in double precision against the exact ones the reports use.

    Adding n doubles can be off by n * 2**-52 of the result, depending on the order
    of partitions; ``changes_report`` tells where that would show after rounding.  Both means
    come from one aggregation.
    """
    means = {"price": ("price_per_sqm", 0), "area": ("total_area", 2)}
    aggregates = [F.count("id").alias("sale_ads_amount")]
    for name, (source, _) in means.items():
        aggregates += [F.avg(F.col(source).cast(MEASURE_DECIMAL)).alias(f"exact_{name}"), F.avg(source).cast(MEASURE_DECIMAL).alias(f"float_{name}")]
    out = with_months(clean).groupBy("month_number_sale").agg(*aggregates).withColumn("sale_month", month_label("month_number_sale"))
    changes = F.lit(False)
    for name, (_, scale) in means.items():
        exact, float_mean = F.col(f"exact_{name}"), F.col(f"float_{name}")
        out = out.withColumn(f"{name}_drift", float_mean - exact)
        changes = changes | ~F.round(exact, scale).eqNullSafe(F.round(float_mean, scale))
    return cast_columns(out.withColumn("changes_report", changes), DRIFT_COLUMNS)
