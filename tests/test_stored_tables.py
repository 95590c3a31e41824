"""Tables kept as several folders: what readers open, and what a small change rewrites. All rows are invented."""

import datetime as dt
import os
import random
from pathlib import Path

from sinopse.operators.current import current_observations
from sinopse.sources import current_table, ledger
from sinopse.sources.current_table import merge_into_current, read_current_table

HISTORY = ("obs_id bigint, tabela string, serie_id bigint, sigla string, codigo bigint, local string, ano string, "
           "valor double, data_carga string, carregado_em timestamp_ntz")


def _history(rng, n):
    start = dt.datetime(2024, 1, 1)
    return [(rng.randrange(10**6), "t", rng.randrange(3), "XA", rng.choice((None, 1, 2, 3, 4)), "Um", str(rng.randrange(2000, 2004)),
             rng.choice((None, rng.random())), "2024-01-01", start + dt.timedelta(days=rng.randrange(9))) for _ in range(n)]


def test_greatest_number_counts_however_many_additions(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger, "MOST_ADDITIONS", 3)
    expected = {}
    for i in range(11):
        entries = [(f"n{i % 4}", 100 - i if i % 2 else i), ("all", i)]
        ledger.add_numbers(spark.createDataFrame(entries, "nome string, numero bigint"), f"{scratch}/list")
        for name, number in entries:
            expected[name] = max(number, expected.get(name, number))
        assert {r.nome: r.numero for r in ledger.latest_numbers(spark, f"{scratch}/list").collect()} == expected
    assert len(ledger._folders(spark, f"{scratch}/list")) <= 4
    assert ledger.latest_numbers(spark, f"{scratch}/none").collect() == []


def test_history_is_moved_once_to_be_merged_and_written(spark, scratch, monkeypatch):
    """Also where a place has most rows, codes are missing and records come twice."""
    rng = random.Random(8)
    rows = _history(rng, 300)
    rows += [(10**6 + i, "t", 1, "XA", 1, "Um", str(2000 + i % 20), float(i), "2024-01-01", dt.datetime(2024, 2, 1)) for i in range(600)] + rows[:50]
    history = spark.createDataFrame(rows, HISTORY)
    written, write = [], current_table._write
    monkeypatch.setattr(current_table, "_write", lambda rows, *to: (written.append(rows), write(rows, *to)))
    merge_into_current(history, scratch)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(serie_id") == 1
    assert sorted(map(str, read_current_table(spark, scratch).collect())) == sorted(map(str, current_observations(history).collect()))
    files = list(Path(scratch, "rows").rglob("*.parquet"))
    assert len(files) < 3 + int(spark.conf.get("spark.sql.shuffle.partitions"))  # three series, each in neighbouring partitions


def test_small_batches_leave_large_parts_alone(spark, scratch):
    """Batches merged one by one give what one merge of all rows gives."""
    rng = random.Random(4)
    batches = [_history(rng, 2000), *(_history(rng, rng.choice((0, 1, 3))) for _ in range(12))]
    written = None
    for batch in batches:
        merge_into_current(spark.createDataFrame(batch, HISTORY), scratch)
        folders = {name: os.stat(f"{scratch}/rows/{name}").st_mtime_ns for name in os.listdir(f"{scratch}/rows") if name.startswith("parte=")}
        written = written or folders
        assert written.items() <= folders.items()
    every = current_observations(spark.createDataFrame([row for batch in batches for row in batch], HISTORY))
    found = read_current_table(spark, scratch)
    assert found.columns == every.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, every.collect()))
    merge_into_current(spark.createDataFrame(batches[0], HISTORY), scratch)
    assert sorted(map(str, read_current_table(spark, scratch).collect())) == sorted(map(str, every.collect()))


def test_many_new_rows_are_read_with_one_shuffle(spark, scratch, monkeypatch):
    rng = random.Random(5)
    batches = [_history(rng, n) for n in (300, 60, 50)]
    for batch in batches:
        merge_into_current(spark.createDataFrame(batch, HISTORY), scratch)
    few = sorted(map(str, read_current_table(spark, scratch, ("valor", "obs_id")).collect()))
    monkeypatch.setattr(current_table, "FEW", 10)
    every = current_observations(spark.createDataFrame([row for batch in batches for row in batch], HISTORY))
    found = read_current_table(spark, scratch)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan parquet") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, every.collect()))
    some = read_current_table(spark, scratch, ("valor", "obs_id"))
    assert some.columns == ["serie_id", "codigo", "ano", "valor", "obs_id"]
    assert sorted(map(str, some.collect())) == few == sorted(map(str, every.select(some.columns).collect()))
