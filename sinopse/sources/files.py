"""Reading delivered CSV files straight from storage.

Text files become rows shaped like delivered lines (caminho, linha, conteudo,
recebido_em), so the wide-export loader runs unchanged on a folder of CSV files.
Spark splits a large file into blocks that many tasks read. Each block counts its
lines, and the counts of the blocks before it give its lines their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sinopse.plans.loading import ingest_wide_exports
from sinopse.session import materialize


def _below(path: Column, root: str) -> Column:
    """The part of a file's path below ``root``, however either names its storage."""
    folder = root.split(":", 1)[-1].strip("/")
    return F.substring_index(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), f"/{folder}/", -1)


def read_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Numbered text lines of every file under ``root`` matching ``pattern``.
    Only a line feed ends a line; what follows the last one counts if it isn't empty.

    The lines are written once to the shared folder, as their numbers hold for one
    way of splitting the files."""
    read = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("recebido_em"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("conteudo"),
    )
    lines = materialize(read)
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(starts, ["file", "block"])
    return numbered.select(_below(F.col("file"), root).alias("caminho"), (F.col("id") + F.col("shift")).cast("int").alias("linha"), "conteudo", "recebido_em")


def ingest_csv_files(
    spark: SparkSession, root: str, tidy_path: str, log_path: str, as_of: Column | None = None
) -> DataFrame:
    """Load a folder of wide CSV exports, subfolders included, into tidy tables with
    the load log; returns the per-file outcomes.

    Every file stands for one delivery, and copying files changes their times. So
    where files share a name, the greatest path supplies the table."""
    lines = read_lines(spark, root).withColumn("recebido_em", F.lit("1970-01-01").cast("timestamp_ntz"))
    return ingest_wide_exports(lines, tidy_path, log_path, as_of)
