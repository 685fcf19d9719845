"""Stock of open listings per month: what was published, what was removed, what is left.

Every listing is an arrival in its publication month and a departure in its removal
month.  Both are counted in one aggregation with map-side combining.  A region then has at most
one row per calendar month, so filling the calendar and the running balance are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglens.functions.dates import removal_time
from listinglens.functions.labels import CITY_TYPE_ID, region_label
from listinglens.operators.grouping import cast_columns
from listinglens.plans.cleaning import attach_advertisement

INVENTORY_COLUMNS = (("region", "string"), ("month", "date"), ("published", "bigint"), ("removed", "bigint"), ("open_at_end", "bigint"))


def market_inventory(flats: DataFrame, advertisement: DataFrame, type_id: str = CITY_TYPE_ID) -> DataFrame:
    """Published, removed and still open listings per region and month, without gaps.

    Takes all advertised flats of one settlement type, outliers included.  The
    calendar runs from the first to the last publication month of all regions.  A
    negative duration counts as 0 days; a listing without one was never removed.
    """
    ads = advertisement.where("first_day_exposition IS NOT NULL").select("id", "first_day_exposition", "days_exposition")
    listings = attach_advertisement(flats.where(F.col("type_id") == type_id).select("id", "city_id"), ads, "inner")
    removed_at = removal_time("first_day_exposition", F.greatest("days_exposition", F.lit(0.0)))
    removed_at = F.when(F.col("days_exposition").isNotNull(), removed_at)  # greatest() would skip a NULL
    moves = F.array(
        F.struct(F.trunc("first_day_exposition", "month").alias("month"), F.lit(1).alias("published"), F.lit(0).alias("removed")),
        F.struct(F.trunc(removed_at.cast("date"), "month").alias("month"), F.lit(0).alias("published"), F.lit(1).alias("removed")),
    )
    moved = listings.select(region_label("city_id").alias("region"), F.inline(moves)).where("month IS NOT NULL")
    monthly = moved.groupBy("region", "month").agg(F.sum("published").alias("published"), F.sum("removed").alias("removed"))

    month_published = F.when(F.col("published") > 0, F.col("month"))
    regions = monthly.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("published", "removed")))).alias("moves"),
        F.min(month_published).alias("first"),
        F.max(month_published).alias("last"),
    )
    everywhere = Window.partitionBy()
    calendar = F.sequence(F.min("first").over(everywhere), F.max("last").over(everywhere), F.expr("INTERVAL 1 MONTH"))
    filled = regions.withColumn("calendar", calendar).select("region", "moves", F.explode("calendar").alias("month"))
    filled = filled.select("region", "month", *[F.coalesce(F.col("moves")[F.col("month")][c], F.lit(0)).alias(c) for c in ("published", "removed")])
    until = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balance = filled.withColumn("open_at_end", F.sum(F.col("published") - F.col("removed")).over(until))
    return cast_columns(balance, INVENTORY_COLUMNS).orderBy("region", "month")
