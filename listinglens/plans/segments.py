"""Which kinds of flats leave the market fastest, per region.

Price and area are cut into quarters of the region's listings.  A segment fixes
any of price, area and room count.  Listings are counted once per full combination, and all
wider segments are added up from these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.labels import CORE_REGION, OUTER_REGION, region_label
from listinglens.operators.grouping import cast_columns
from listinglens.operators.quantiles import Quantile, exact_quantiles

#: Days within which a removed listing counts as fast.
FAST_DAYS = 90
ANY, UNKNOWN = "any", "unknown"
ATTRIBUTES = ("price_tier", "area_tier", "rooms")

SEGMENT_COLUMNS = (
    ("region", "string"),
    ("price_tier", "string"),
    ("area_tier", "string"),
    ("rooms", "string"),
    ("ads_amount", "bigint"),
    ("fast_amount", "bigint"),
    ("fast_part", "double"),
    ("beats_wider", "boolean"),
)


def quarter_tiers(listings: DataFrame, columns: dict[str, str]) -> dict[str, Column]:
    """For each new name, the quarter '1' to '4' of its column among the listings of the same ``region``.

    Equal values share a quarter.  The limits of all columns and regions come from shared passes.
    """
    regions = (CORE_REGION, OUTER_REGION)
    split = {(name, r): F.when(F.col("region") == r, F.col(c)).cast("double").alias(f"{name}_{i}") for name, c in columns.items() for i, r in enumerate(regions)}
    wanted = [Quantile(f"{name}_{i}_{q}", f"{name}_{i}", q / 4) for name in columns for i in range(len(regions)) for q in (1, 2, 3)]
    limits = exact_quantiles(listings.select(*split.values()), wanted)

    def tier(name: str, column: str) -> Column:
        out = F.lit("4")
        for q in (3, 2, 1):
            limit = F.when(F.col("region") == regions[0], F.lit(limits[f"{name}_0_{q}"])).otherwise(F.lit(limits[f"{name}_1_{q}"]))
            out = F.when(F.col(column) <= limit, F.lit(str(q))).otherwise(out)
        return out

    return {name: tier(name, column) for name, column in columns.items()}


def attractive_segments(clean: DataFrame, fast_days: int = FAST_DAYS) -> DataFrame:
    """Listings of every segment, how many left within ``fast_days``, and whether narrowing to it helps.

    A free attribute reads 'any' and an unknown room count 'unknown'.  ``beats_wider`` is true where
    the fast share is above that of every segment with one attribute less; NULL if none is fixed.
    """
    listings = clean.withColumn("region", region_label("city_id"))
    tiers = quarter_tiers(listings, {"price_tier": "price_per_sqm", "area_tier": "total_area"})
    tiered = listings.withColumns(tiers | {"rooms": F.coalesce(F.col("rooms").cast("string"), F.lit(UNKNOWN))})
    fast = F.count_if(F.col("days_exposition") <= fast_days).alias("fast_amount")
    cells = tiered.groupBy("region", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("ads_amount"), fast)

    # Every cell counts for the eight segments that it lies in.
    for a in ATTRIBUTES:
        cells = cells.withColumn(a, F.explode(F.array(F.col(a), F.lit(ANY))))
    segments = cells.groupBy("region", *ATTRIBUTES).agg(F.sum("ads_amount").alias("ads_amount"), F.sum("fast_amount").alias("fast_amount"))

    # Each segment meets those with one attribute less; whole numbers compare the shares exactly.
    freed = [F.when(F.col(a) != ANY, F.struct(*[F.lit(ANY).alias(b) if a == b else F.col(b) for b in ATTRIBUTES])) for a in ATTRIBUTES]
    narrow = segments.withColumn("wider", F.explode_outer(F.array_compact(F.array(*freed))))
    wider = segments.select("region", F.struct(*ATTRIBUTES).alias("wider"), F.col("ads_amount").alias("wider_ads"), F.col("fast_amount").alias("wider_fast"))
    compared = narrow.join(wider, ["region", "wider"], "left")
    beats = F.col("fast_amount") * F.col("wider_ads") > F.col("wider_fast") * F.col("ads_amount")
    out = compared.groupBy("region", *ATTRIBUTES, "ads_amount", "fast_amount").agg(F.bool_and(beats).alias("beats_wider"))
    return cast_columns(out.withColumn("fast_part", F.col("fast_amount") / F.col("ads_amount")), SEGMENT_COLUMNS)
