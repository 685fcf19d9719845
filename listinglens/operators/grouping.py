"""Shares, ranks, top-k and extremes over aggregated rows.

These windows run after aggregation, on one row per group, so a window
without a partition key sees a handful of rows (months, regions, buckets),
never listing-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.functions.numeric import share


def _window(partition: Sequence[str]) -> Window:
    return Window.partitionBy(*partition) if partition else Window.partitionBy()


def with_share(df: DataFrame, count_col: str, name: str, within: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """Add ``name`` = ``count_col`` over its sum within ``within`` (all rows when empty)."""
    total = F.sum(F.col(count_col)).over(_window(within))
    return df.withColumn(name, share(F.col(count_col), total, scale))


def with_dense_rank(df: DataFrame, by: str, name: str, within: Sequence[str] = (), ascending: bool = False) -> DataFrame:
    """Add a ``bigint`` dense rank of ``by``: ties share a rank, no gaps."""
    order = F.col(by).asc() if ascending else F.col(by).desc()
    w = (Window.partitionBy(*within) if within else Window.partitionBy()).orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w).cast("bigint"))


def top_k(df: DataFrame, by: str, k: int, name: str, within: Sequence[str] = ()) -> DataFrame:
    """Rows whose dense rank of ``by`` (descending) within ``within`` is at most ``k``; ties kept."""
    return with_dense_rank(df, by, name, within).where(F.col(name) <= F.lit(k))


def share_by(df: DataFrame, keys: Sequence[str], count_name: str, share_name: str, count_col: str = "id") -> DataFrame:
    """Rows per key (non-NULL ``count_col``) and each key's share of all rows."""
    counts = df.groupBy(*keys).agg(F.count(F.col(count_col)).alias(count_name))
    return with_share(counts, count_name, share_name)


def extremes(df: DataFrame, label: str, measures: Sequence[str], label_name: str = "month") -> DataFrame:
    """For each measure, the rows holding its largest (``max``) and smallest (``min``) value.

    Ties all appear, and a single row is both.  Output: measure, kind, label, value.
    """
    if not measures:
        raise ValueError("no measures given")
    stacked = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    long = df.selectExpr(f"`{label}` AS {label_name}", f"stack({len(measures)}, {stacked}) AS (measure, value)")
    w = Window.partitionBy("measure")
    ends = F.array(*[F.struct(F.lit(kind).alias("kind"), f("value").over(w).alias("end")) for kind, f in (("max", F.max), ("min", F.min))])
    out = long.withColumn("_ends", ends).select("*", F.inline("_ends")).where("value = end")
    return out.select(
        F.col("measure").cast("string"),
        F.col("kind").cast("string"),
        F.col(label_name).cast("string"),
        F.col("value").cast("double"),
    )


def cast_columns(df: DataFrame, types: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``types`` in order, each cast to its declared Spark type."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types])


def col_or_expr(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
