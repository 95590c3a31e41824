"""Orderings that produce an explicit position column.

Positions must be columns (result sets are unordered), so every ordering
here numbers rows 1, 2, ... densely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sinopse.session import materialize


def dense_position(df: DataFrame, order: Sequence[Column | str], name: str = "posicao") -> DataFrame:
    """Number the rows of a frame of any size by a total order, without
    funnelling it through one task.

    The frame is range-partitioned and sorted by ``order``; within each
    partition ``monotonically_increasing_id`` counts rows in order (its upper
    bits hold the partition index, its lower 33 bits the row index). A
    per-partition count, one row per partition, gives each partition its
    offset. The sorted frame is checkpointed to the shared folder first, so
    both uses see the same partitions even if a task is re-run.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__id"), 33)
    counts = sorted_df.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    local = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = sorted_df.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, (F.col("__offset") + local + 1).cast("long")).drop(
        "__id", "__part", "__offset"
    )


def collation_key(col: Column | str, collation: str = "UNICODE") -> Column:
    """Text compared by the Unicode Collation Algorithm (ICU root order):
    accents and case only break ties between otherwise equal letters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, collation)
