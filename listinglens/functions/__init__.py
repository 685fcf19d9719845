"""Column expressions built from Spark built-ins only."""

from listinglens.functions.dates import REPORT_YEARS, in_years, month_number, removal_time
from listinglens.functions.labels import (
    CITY_TYPE_ID,
    CORE_CITY_ID,
    CORE_REGION,
    DURATION_EDGES,
    DURATION_LABELS,
    LONG_DURATION,
    MONTH_LABELS,
    OPEN_DURATION,
    OUTER_REGION,
    duration_bucket,
    month_label,
    region_label,
)
from listinglens.functions.numeric import (
    COUNT_DECIMAL,
    MEASURE_DECIMAL,
    decimal_mean,
    mean_2dp,
    mean_whole,
    share,
    unit_price,
)

__all__ = [
    "CITY_TYPE_ID",
    "CORE_CITY_ID",
    "CORE_REGION",
    "COUNT_DECIMAL",
    "DURATION_EDGES",
    "DURATION_LABELS",
    "LONG_DURATION",
    "MEASURE_DECIMAL",
    "MONTH_LABELS",
    "OPEN_DURATION",
    "OUTER_REGION",
    "REPORT_YEARS",
    "decimal_mean",
    "duration_bucket",
    "in_years",
    "mean_2dp",
    "mean_whole",
    "month_label",
    "month_number",
    "region_label",
    "removal_time",
    "share",
    "unit_price",
]
