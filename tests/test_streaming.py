"""Streams fed file by file, with late and repeated rows and a restart,
compared with the batch results over all rows."""

import datetime as dt
import random

from compare import diff_rows
from sinopse.operators.current import current_observations
from sinopse.plans.loadlog_reports import load_log_summary
from sinopse.sources.current_table import read_current_table
from sinopse.sources.exports import tidy_wide_rows
from sinopse.streaming import current as current_stream
from test_operators import OBS_SCHEMA, T0, obs_row


def write_parts(spark, rows, schema, folder, parts):
    for i, chunk in enumerate(parts):
        spark.createDataFrame([rows[j] for j in chunk], schema).coalesce(1).write.parquet(f"{folder}/lote={i}")


def test_current_stream_with_restart(spark, scratch):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        when = T0 + dt.timedelta(days=rng.randint(0, 40))
        rows.append(obs_row(i, rng.randint(1, 2), rng.randint(1, 4), str(rng.randint(2019, 2021)), rng.choice([None, 1.0, 2.0, 3.0]), when))
    rows += rows[:5]  # records ingested twice
    rng.shuffle(rows)
    src, out = f"{scratch}/src", f"{scratch}/out"
    # Invented history split over files; the second run starts after more files appear.
    write_parts(spark, rows, OBS_SCHEMA, f"{src}", [range(0, 20), range(20, 40)])
    stream = current_stream.parquet_stream(spark, src, files_per_batch=1)
    current_stream.start_current_stream(stream, f"{out}/table", f"{out}/cp").awaitTermination()
    spark.createDataFrame(rows[40:], OBS_SCHEMA).coalesce(1).write.parquet(f"{src}/lote=9")
    stream = current_stream.parquet_stream(spark, src, files_per_batch=1)
    current_stream.start_current_stream(stream, f"{out}/table", f"{out}/cp").awaitTermination()
    got = [tuple(r) for r in read_current_table(spark, f"{out}/table").collect()]
    want = [tuple(r) for r in current_observations(spark.createDataFrame(rows, OBS_SCHEMA)).collect()]
    assert diff_rows(got, want) is None


def test_a_stream_reads_a_single_file_and_a_folder(spark, scratch):
    rows = [obs_row(i, i % 3, 1, "2020", float(i), T0) for i in range(9)]
    spark.createDataFrame(rows, OBS_SCHEMA).repartition(3).write.parquet(f"{scratch}/folder.parquet")
    spark.createDataFrame(rows, OBS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/one")
    (file,) = spark.read.parquet(f"{scratch}/one").inputFiles()
    for i, path in enumerate((f"{scratch}/folder.parquet", file)):
        stream = current_stream.parquet_stream(spark, path)
        current_stream.start_current_stream(stream, f"{scratch}/{i}", f"{scratch}/cp{i}").awaitTermination()
        assert read_current_table(spark, f"{scratch}/{i}").count() == 3
