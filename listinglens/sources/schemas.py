"""Declared schemas of the listing tables.

Types are declared rather than inferred so that a drifting export (an int
column written as long, a date written as string) fails loudly at read time
instead of silently changing comparisons or rounding downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLATS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("type_id", T.StringType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("ceiling_height", T.DoubleType()),
        T.StructField("floors_total", T.IntegerType()),
        T.StructField("living_area", T.DoubleType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("is_apartment", T.BooleanType()),
        T.StructField("open_plan", T.BooleanType()),
        T.StructField("kitchen_area", T.DoubleType()),
        T.StructField("balcony", T.IntegerType()),
        T.StructField("airports_nearest", T.DoubleType()),
        T.StructField("parks_around3000", T.IntegerType()),
        T.StructField("ponds_around3000", T.IntegerType()),
    ]
)

ADVERTISEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_day_exposition", T.DateType()),
        T.StructField("days_exposition", T.DoubleType()),
        T.StructField("last_price", T.DoubleType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

SETTLEMENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("type_id", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

SCHEMAS = {
    "flats": FLATS_SCHEMA,
    "advertisement": ADVERTISEMENT_SCHEMA,
    "city": CITY_SCHEMA,
    "settlement_type": SETTLEMENT_TYPE_SCHEMA,
}

# Columns of the advertisement that are attached to a flat.
ADVERTISEMENT_VALUE_COLUMNS = ("first_day_exposition", "days_exposition", "last_price")
