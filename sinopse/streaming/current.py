"""Streaming upkeep of the current-value table.

Loaded rows arrive as a stream in any order and batch split. Each
micro-batch is merged into the current table (see
:mod:`sinopse.sources.current_table`); the merge keeps the greatest
(carregado_em, obs_id) per key, so a late row replaces the stored one only
if it wins, a repeated record changes nothing, and no row is dropped for
arriving late (there is no watermark). Progress is kept in the checkpoint
folder; a batch replayed after a restart is merged again with the same
result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sinopse.sources.current_table import merge_into_current


def start_current_stream(stream: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the query merging each micro-batch of ``stream`` into the table."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, target_path)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def parquet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the Parquet table at ``path``, one file or a folder of part files, as a
    stream; new part files are picked up as they appear."""
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if {os.path.basename(file) for file in table.inputFiles()} == {os.path.basename(path)}:
        path = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only by a pattern
    return reader.parquet(path)
