"""Column expressions that label listings: region, time-on-market bucket, month.

The labels are the published report vocabulary and must match it exactly, so
they are kept here as plain constants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locality code of the core city, and the two region labels of the reports.
CORE_CITY_ID = "6X8I"
CORE_REGION = "Санкт-Петербург"
OUTER_REGION = "ЛенОбл"

# Settlement type code of a city ("город"), the scope of both reports.
CITY_TYPE_ID = "F8EM"

# Time-on-market buckets: inclusive upper edge in days and label, then the
# label past the last edge and the label of listings that are still open.
DURATION_EDGES = ((30, "1-до месяца"), (90, "2-до трех месяцев"), (180, "3-до полугода"))
LONG_DURATION = "4-более полугода"
OPEN_DURATION = "5-не снято"
DURATION_LABELS = tuple(label for _, label in DURATION_EDGES) + (LONG_DURATION, OPEN_DURATION)

# Lower-case short month names, January to December, as the reports print them.
MONTH_LABELS = ("янв", "фев", "мар", "апр", "мая", "июн", "июл", "авг", "сен", "окт", "ноя", "дек")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_label(
    city_id: str | Column = "city_id",
    core_city_id: str = CORE_CITY_ID,
    core: str = CORE_REGION,
    outer: str = OUTER_REGION,
) -> Column:
    """``core`` when the code equals ``core_city_id`` exactly, else ``outer``.

    NULL and look-alike codes (other case, blanks, Cyrillic letters) fall in the
    outer region, as the ``ELSE`` branch of a ``CASE`` does.
    """
    return F.when(_col(city_id) == F.lit(core_city_id), F.lit(core)).otherwise(F.lit(outer))


def duration_bucket(
    days: str | Column = "days_exposition",
    edges: Sequence[tuple[float, str]] = DURATION_EDGES,
    beyond: str = LONG_DURATION,
    missing: str = OPEN_DURATION,
) -> Column:
    """Bucket of a duration: the first edge it does not exceed, upper edges inclusive.

    Zero and negative durations land in the first bucket, values past the last
    edge in ``beyond``, and NULL (a listing still open) in ``missing``.
    """
    d = _col(days)
    expr = None
    for edge, label in edges:
        cond = d <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(edges[-1][0])
    expr = expr.when(d > last, F.lit(beyond)) if expr is not None else F.when(d > last, F.lit(beyond))
    return expr.otherwise(F.lit(missing))


def month_label(month_number: str | Column, labels: Sequence[str] = MONTH_LABELS) -> Column:
    """Label of a month number 1-12; NULL for NULL.

    A ``CASE`` on the number rather than indexing an array literal, because an
    array lookup with a NULL index is not reliably NULL.
    """
    m = _col(month_number)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(m == F.lit(i), F.lit(label)) if expr is None else expr.when(m == F.lit(i), F.lit(label))
    return expr


def month_position(label: str | Column, labels: Sequence[str] = MONTH_LABELS) -> Column:
    """Month number 1-12 of a month label, for ordering; 0 for an unknown label."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), _col(label))
