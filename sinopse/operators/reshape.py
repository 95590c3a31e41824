"""Conforming the columns of a delivered table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def conform_columns(df: DataFrame, rename: Mapping[str, str], drop: Sequence[str]) -> DataFrame:
    """Rename source columns and drop others; a missing source column is an
    error raised before anything is written."""
    missing = [c for c in [*rename, *drop] if c not in df.columns]
    if missing:
        raise ValueError(f"missing source columns: {missing}")
    return df.withColumnsRenamed(dict(rename)).drop(*drop)
