"""Streaming upkeep of the per-table load-log summary.

Log rows are de-duplicated on log_id and aggregated per table by Spark's
stateful streaming operators; the state lives in the checkpoint folder, so
a restart neither loses nor double-counts rows. The summary (one row per
table name) is rewritten whole after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.sources.loadlog import ERROR, SUCCESS
from sinopse.sources.tables_io import replace_table


def summary_aggregate(log_stream: DataFrame) -> DataFrame:
    """The streaming aggregate behind the summary."""
    unique = log_stream.dropDuplicates(["log_id"])
    latest = F.max(F.struct("dt_inicio_carga", "log_id", "resultado")).alias("__last")
    return unique.groupBy("nm_base").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count(F.when(F.col("resultado") == ERROR, 1)).alias("erros"),
        latest,
        F.max(F.when(F.col("resultado") == SUCCESS, F.col("dt_fim_carga"))).alias("ultimo_sucesso_fim"),
    )


def start_summary_stream(log_stream: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select(
            "nm_base", "execucoes", "erros", F.col("__last.resultado").alias("ultimo_resultado"), "ultimo_sucesso_fim"
        )
        replace_table(summary, target_path)

    writer = (
        summary_aggregate(log_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
