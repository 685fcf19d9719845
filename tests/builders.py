"""Small tables built in the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from listinglens.sources.schemas import ADVERTISEMENT_SCHEMA, FLATS_SCHEMA


def flats(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Flats from dicts; unspecified columns are NULL."""
    names = FLATS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FLATS_SCHEMA)


def ads(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = ADVERTISEMENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ADVERTISEMENT_SCHEMA)


def through_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The same rows after a round trip through a Parquet file."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def below(plan: str, node: str) -> list[str]:
    """What lies below each line of a printed plan that names ``node``."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if node in line:
            end = next((k for k in range(i + 1, len(lines)) if depths[k] <= depths[i]), len(lines))
            found.append("\n".join(lines[i + 1 : end]))
    return found
