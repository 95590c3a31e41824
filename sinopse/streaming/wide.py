"""Streaming load of wide CSV exports whose lines arrive as a stream.

Each micro-batch of lines is added to a line store, partitioned by table and
batch (a batch that runs again overwrites its own part). The tables whose files
received lines are then rebuilt from their stored lines, with the same rules as
the batch loader: latest delivery per path, latest path per table name, failing
files give no rows. Lines of an older delivery that arrive late never win over a
newer one, because the newest delivery is chosen from all stored lines. Log rows
are kept by batch too, so a batch that runs again logs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.sources import loadlog
from sinopse.sources.exports import is_wide_export, table_name, tidy_wide_rows
from sinopse.sources.tables_io import read_tidy_tables, replace_tables

LINES_SCHEMA = "caminho string, linha int, conteudo string, recebido_em timestamp_ntz, tabela string, lote bigint"


def _write_batch(df: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write a batch's rows, in place of those that an earlier try of it left."""
    (
        df.withColumn("lote", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "lote")
        .parquet(path)
    )


def start_wide_stream(
    line_stream: DataFrame, out_dir: str, checkpoint_path: str, as_of: Column | None = None, available_now: bool = True
):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(is_wide_export("caminho")).withColumn("tabela", table_name("caminho"))
        lines = lines.select("caminho", "linha", "conteudo", "recebido_em", "tabela")
        _write_batch(lines.hint("rebalance", "tabela"), batch_id, f"{out_dir}/lines", "tabela")
        stored = spark.read.schema(LINES_SCHEMA).parquet(f"{out_dir}/lines")
        touched = stored.where(F.col("lote") == batch_id).select("tabela").distinct()
        start = loadlog.utc_now()
        rows, outcomes = tidy_wide_rows(stored.join(touched, "tabela", "left_semi"), as_of, materialize=True)
        supplied = outcomes.where("fornece")
        replace_tables(rows, supplied, f"{out_dir}/tidy")
        entries = loadlog.log_entries(supplied.withColumnRenamed("tabela", "nm_base"), start, loadlog.utc_now())
        _write_batch(entries.coalesce(1), batch_id, f"{out_dir}/log")

    writer = line_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tidy rows of the tables whose latest outcome is a success."""
    tidy = read_tidy_tables(spark, f"{out_dir}/tidy")
    return tidy.select("tabela", "sigla", "codigo", "local", "ano", "valor", "data_carga")
