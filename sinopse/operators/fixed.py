"""Fixed-grain values: aggregates computed on a whole table or per group and
put back on every row, before any report filter applies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinopse.session import materialize


def attach_global(df: DataFrame, aggregates: DataFrame | dict[str, Column], source: DataFrame | None = None) -> DataFrame:
    """Put whole-table aggregates on every row.

    ``aggregates`` is either a one-row frame (already aggregated) or a dict of
    aggregate Columns evaluated over ``source`` (default ``df``). Each value
    becomes an uncorrelated scalar subquery: Spark runs the aggregate once
    (merging subqueries over the same frame into one job, with a map-side
    partial step) and hands its result to every task as a constant. No join
    is planned, and the fact rows are never funnelled through one partition
    the way an unpartitioned window would.
    """
    if isinstance(aggregates, dict):
        if source is None:
            df = materialize(df)
        base = df if source is None else source
        aggregates = base.agg(*(c.alias(n) for n, c in aggregates.items()))
    return df.select("*", *(aggregates.select(n).scalar().alias(n) for n in aggregates.columns))


def attach_fixed(
    df: DataFrame, keys: Iterable[str], aggregates: dict[str, Column], source: DataFrame | None = None
) -> DataFrame:
    """Put per-group aggregates on every row of the group.

    The per-group frame is joined back null-safely, so a NULL key is a group
    of its own. The join strategy (broadcast or shuffle) is left to Spark,
    which measures the aggregated side at run time. Without ``source`` the
    frame is aggregated over itself and is materialized first.
    """
    keys = list(keys)
    if source is None:
        df = materialize(df)
    base = df if source is None else source
    grouped = base.groupBy(*keys).agg(*(c.alias(n) for n, c in aggregates.items()))
    renamed = grouped.select(*(F.col(k).alias(f"__k_{k}") for k in keys), *aggregates.keys())
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*(f"__k_{k}" for k in keys))
