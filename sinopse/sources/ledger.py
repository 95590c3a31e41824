"""A list of names and numbers in which a name's greatest number counts.

Tables that consist of several folders use it to say which of them hold: a folder
counts for readers from the moment its entry is there. An addition is one file, so it
is there as a whole or not at all, and runs that add at the same time don't disturb
each other. Once many additions have piled up, a summary of them is written, and
readers open it instead of them. It names the additions that it contains, so one that
was written at the same time isn't missed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "nome string, numero bigint, contem string"
#: Additions that readers open one by one before a summary replaces them.
MOST_ADDITIONS = 16
_SUMMARY = "summary-"


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(*(f"{path}/{folder}" for folder in folders))


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The summary and the additions that count, by their folders' names."""
    try:
        files = spark.read.schema(_SCHEMA).option("recursiveFileLookup", True).parquet(path).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found = {file.rsplit("/", 2)[1] for file in files}
    summary = sorted(name for name in found if name.startswith(_SUMMARY))[-1:]
    contained = {row.contem for row in _read(spark, path, summary).where("contem IS NOT NULL").collect()}
    return summary + sorted(name for name in found - contained if not name.startswith(_SUMMARY))


def _latest(entries: DataFrame) -> DataFrame:
    return entries.where("nome IS NOT NULL").groupBy("nome").agg(F.max("numero").alias("numero"))


def latest_numbers(spark: SparkSession, path: str) -> DataFrame:
    """nome and numero: the greatest number of every name in the list at ``path``."""
    return _latest(_read(spark, path, _folders(spark, path)))


def add_numbers(entries: DataFrame, path: str) -> None:
    """Add ``entries`` (nome, numero) to the list at ``path``."""
    spark, none = entries.sparkSession, F.lit(None).cast("string").alias("contem")
    name = f"{time.time_ns()}-{uuid.uuid4().hex}"
    entries.select(F.col("nome").cast("string"), F.col("numero").cast("long"), none).coalesce(1).write.parquet(f"{path}/{name}")
    folders = _folders(spark, path)
    if len(folders) > MOST_ADDITIONS:
        summaries = [folder for folder in folders if folder.startswith(_SUMMARY)]
        earlier = _read(spark, path, summaries).where("contem IS NOT NULL")
        contained = spark.createDataFrame([(None, None, folder) for folder in folders if folder not in summaries], _SCHEMA)
        entries = _latest(_read(spark, path, folders)).withColumn("contem", none)
        entries.unionByName(earlier).unionByName(contained).coalesce(1).write.parquet(f"{path}/{_SUMMARY}{name}")
