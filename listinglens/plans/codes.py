"""Repair mistyped locality and settlement type codes before reports read them.

Codes are typed by hand, so some differ from a valid one only in case, blanks or a
Cyrillic letter that looks like a Latin one.  The reports match codes exactly and would count
such a flat of the core city outside of it.  Valid codes are indexed by their common
look, so that one match can be told from several.  The index is as small as the code
tables, and each flat looks up both codes without a shuffle of the flats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.operators.grouping import cast_columns

#: Cyrillic capitals and the Latin ones that they look like.
CYRILLIC = "АВЕКМНОРСТУХІЈЅ"
LATIN = "ABEKMHOPCTYXIJS"
VALID, REPAIRED, UNKNOWN, MISSING = "valid", "repaired", "unknown", "missing"

REPAIR_COLUMNS = (("id", "bigint"), ("city_id", "string"), ("city_check", "string"), ("type_id", "string"), ("type_check", "string"))


def look(code: Column) -> Column:
    """What codes that look alike have in common: no outer blanks, capitals, Latin letters."""
    return F.translate(F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", "")), CYRILLIC, LATIN)


def repair_code(rows: DataFrame, column: str, check: str, valid: DataFrame) -> DataFrame:
    """``rows`` with the codes in ``column`` repaired, and ``check`` telling how each one was.

    ``valid`` has the valid codes in a column of the same name.  A code that is none of them
    becomes the one valid code that looks like it; with none or several, it stays and is unknown.
    """
    codes = valid.select(F.col(column).alias("_code")).where("_code IS NOT NULL")
    index = codes.groupBy(look(F.col("_code")).alias("_look")).agg(F.collect_set("_code").alias("_codes"))
    found = rows.join(index, look(F.col(column)) == F.col("_look"), "left")
    state = (
        F.when(F.col(column).isNull(), MISSING)
        .when(F.array_contains("_codes", F.col(column)), VALID)
        .when(F.size("_codes") == 1, REPAIRED)
        .otherwise(UNKNOWN)
    )
    repaired = F.when(F.col(check) == REPAIRED, F.col("_codes")[0]).otherwise(F.col(column))
    return found.withColumn(check, state).withColumn(column, repaired).drop("_look", "_codes")


def repair_codes(flats: DataFrame, city: DataFrame, settlement_type: DataFrame) -> DataFrame:
    """``flats`` with both codes repaired, and ``city_check`` and ``type_check``."""
    return repair_code(repair_code(flats, "city_id", "city_check", city), "type_id", "type_check", settlement_type)


def code_checks(repaired: DataFrame) -> DataFrame:
    """The codes of every flat after the repair, and how each one was before."""
    return cast_columns(repaired, REPAIR_COLUMNS)


def unknown_codes(repaired: DataFrame) -> DataFrame:
    """Codes that need a look by hand: ``code_column``, ``code`` and the number of flats with it, most frequent first."""
    sides = [F.struct(F.lit(c).alias("code_column"), F.col(c).alias("code"), F.col(k).alias("state")) for c, k in (("city_id", "city_check"), ("type_id", "type_check"))]
    unknown = repaired.select(F.inline(F.array(*sides))).where(F.col("state") == UNKNOWN)
    return unknown.groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("n_flats")).orderBy(F.desc("n_flats"), "code_column", "code")
