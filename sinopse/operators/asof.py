"""As-of lookups: the latest known value at or before a row's period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    base: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    period: str,
    values: dict[str, str],
    period_as: str,
) -> DataFrame:
    """For each base row, the ``other`` row with the same keys and the
    greatest period not after the base period among rows with a non-NULL
    value. ``values`` maps output names to ``other`` columns; ``period_as``
    names the matched period. Unmatched rows get NULLs.

    Both sides are stacked and scanned once in period order per key, with
    the other side sorted first on equal periods, carrying the last match
    forward (no pairwise join of all earlier periods).
    """
    keys = list(keys)
    first_value = next(iter(values.values()))
    hit = F.struct(F.col(period).alias(period_as), *(F.col(src).alias(dst) for dst, src in values.items()))
    right = other.where(F.col(first_value).isNotNull()).select(
        *keys, period, F.lit(0).alias("__side"), hit.alias("__hit")
    )
    left = base.withColumn("__side", F.lit(1))
    stacked = left.unionByName(right, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(period, "__side").rowsBetween(Window.unboundedPreceding, 0)
    carried = stacked.withColumn("__match", F.last("__hit", ignorenulls=True).over(w))
    out = carried.where(F.col("__side") == 1)
    return out.select(
        *base.columns,
        F.col(f"__match.{period_as}").alias(period_as),
        *(F.col(f"__match.{dst}").alias(dst) for dst in values),
    )


def latest_known(
    rows: DataFrame, keys: Sequence[str], period: str, value: str, upto: Column | None = None
) -> DataFrame:
    """Per key, the value at the greatest period (optionally not after
    ``upto``) among rows with a non-NULL value, and that period."""
    known = rows.where(F.col(value).isNotNull())
    if upto is not None:
        known = known.where(F.col(period) <= upto)
    return known.groupBy(*keys).agg(
        F.max_by(value, period).alias(value), F.max(period).alias(period)
    )
