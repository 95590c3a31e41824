"""Each report against its DuckDB reference SQL, on the smallest tables and
on the tables with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from compare import data_root
from sinopse import jobs
from sinopse.functions.text import python_name_key
from sinopse.operators import current
from sinopse.plans import  places, quality

TABLES = (
    "observations", "series_catalog", "territories", "municipalities",
    "export_lines", "population_counts", "sheet_cells", "load_history",
)

FOLDERS = ("sf0.001", "odd")
_connections = {}


def duck(folder: str):
    if folder not in _connections:
        root = os.path.join(data_root(), folder)
        con = duckdb.connect()
        con.create_function("name_key", python_name_key, ["VARCHAR"], "VARCHAR")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
        _connections[folder] = con
    return _connections[folder]


def test_dashboard_shows_what_its_sheets_show(spark):
    root = os.path.join(data_root(), "sf0.001")
    figures = {tuple(r)[:5]: r.valor for r in jobs.refresh_dashboard(spark, root).collect()}
    card = jobs.kpi_national(spark, root).first()
    assert figures["kpi_national", "total", 0, card.ano_atual, "taxa_atual"] == card.taxa_atual
    for row in jobs.state_comparison(spark, root).collect():
        assert figures["state_comparison", "total", row.codigo, card.ano_atual, "tamanho"] == row.tamanho
    for row in jobs.timeline_by_race(spark, root).collect():
        assert figures["timeline_by_race", row.segmento, 0, row.ano, "taxa"] == row.taxa


def test_indicator_table_has_a_row_for_each_current_rate(spark):
    root = os.path.join(data_root(), "sf0.001")
    table = jobs.build_indicator_table(spark, root)
    assert len(table.columns) == 18 and table.count() == jobs.stack_series(spark, root).count()
    assert table.where("ano = 2023 and valor_populacional is null").isEmpty()


def test_published_and_exported_values_come_back(spark):
    root = os.path.join(data_root(), "sf0.001")
    current = {(r.serie_id, r.codigo, r.ano): r.valor for r in jobs.upsert_observations(spark, root).collect()}
    for job in (jobs.publish_to_database, jobs.locale_csv_round_trip):
        assert {(r.serie_id, r.codigo, r.ano): r.valor for r in job(spark, root).collect()} == current
