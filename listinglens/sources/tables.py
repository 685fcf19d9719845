"""Readers for the listing tables.

Every reader takes the table location as an argument.  A table is either a
single Parquet file or a directory of Parquet files; both are read with the
declared schema, so projections and filters applied later reach the scan as
``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listinglens.sources.schemas import (
    ADVERTISEMENT_SCHEMA,
    CITY_SCHEMA,
    FLATS_SCHEMA,
    SETTLEMENT_TYPE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` or ``name/``."""
    single = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(single) or "://" in data_dir:
        return single
    return os.path.join(data_dir, name)


def read_flats(spark: SparkSession, path: str) -> DataFrame:
    """Flats as stored: one row per listed apartment, values unchanged."""
    return spark.read.schema(FLATS_SCHEMA).parquet(path)


def read_advertisement(spark: SparkSession, path: str) -> DataFrame:
    """Advertisement rows as stored, repeated copies included."""
    return spark.read.schema(ADVERTISEMENT_SCHEMA).parquet(path)


def read_city(spark: SparkSession, path: str) -> DataFrame:
    """Locality codes and their names."""
    return spark.read.schema(CITY_SCHEMA).parquet(path)


def read_settlement_type(spark: SparkSession, path: str) -> DataFrame:
    """Settlement type codes and their names."""
    return spark.read.schema(SETTLEMENT_TYPE_SCHEMA).parquet(path)


def distinct_advertisements(advertisement: DataFrame) -> DataFrame:
    """One advertisement row per listing id.

    The export repeats some rows verbatim, and rows sharing an id are copies,
    so keeping one row per id is the same as dropping repeated rows.  Keying the
    de-duplication on ``id`` alone makes its shuffle hash-partition the rows by
    ``id``, which the join with ``flats`` on ``id`` then reuses instead of
    shuffling the advertisements a second time.  Use
    :func:`listinglens.sources.keys.validate_listing_keys` to confirm the
    precondition on untrusted data.
    """
    return advertisement.dropDuplicates(["id"])


class ListingTables:
    """The four tables of one data directory, read lazily with declared types."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def flats(self) -> DataFrame:
        return read_flats(self.spark, table_path(self.data_dir, "flats"))

    def advertisement(self) -> DataFrame:
        return read_advertisement(self.spark, table_path(self.data_dir, "advertisement"))

    def city(self) -> DataFrame:
        return read_city(self.spark, table_path(self.data_dir, "city"))

    def settlement_type(self) -> DataFrame:
        return read_settlement_type(self.spark, table_path(self.data_dir, "settlement_type"))
