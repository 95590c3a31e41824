"""Access to the input tables of the indicator workload by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables and what they hold.
#   observations      stacked history of loaded tidy rows (largest, grows)
#   series_catalog    the series a value belongs to (fixed, small)
#   territories       the country, regions and states (fixed, small)
#   municipalities    municipal places (grows)
#   export_lines      text lines of delivered wide CSV files (grows)
#   population_counts long CSV rows of municipal population (grows)
#   sheet_cells       non-empty cells of delivered workbooks (grows)
#   load_history      earlier load log, append-only (grows)
TABLE_NAMES = (
    "observations",
    "series_catalog",
    "territories",
    "municipalities",
    "export_lines",
    "population_counts",
    "sheet_cells",
    "load_history",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).observations`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
