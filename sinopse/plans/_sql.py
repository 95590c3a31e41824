"""Shared pieces of the DuckDB reference SQL that the tests compare reports with."""

from __future__ import annotations

from sinopse.operators.current import CURRENT_ROWS_SQL


def trend_sql(v: str) -> str:
    """DuckDB form of format_trend."""
    mag = f"replace(printf('%.1f', round(abs({v}) * 100, 1)), '.', ',') || '%'"
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} = 0 THEN 'No Change' "
        f"WHEN {v} > 0 THEN '▲ ' || {mag} ELSE '▼ ' || {mag} END"
    )


def with_current(*ctes: str) -> str:
    """A WITH clause starting with the current rows."""
    return "WITH " + ",\n".join([CURRENT_ROWS_SQL.strip(), *ctes]) + "\n"


LATEST_ILLITERACY_CTE = """lat AS (
    SELECT max(c.ano) AS l FROM current_rows c JOIN series_catalog s USING (serie_id)
    WHERE s.tema = 'analfabetismo')"""


def series_rows_cte(name: str, where: str) -> str:
    return f"""{name} AS (
    SELECT c.*, s.tema, s.nivel, s.segmento FROM current_rows c JOIN series_catalog s USING (serie_id)
    WHERE {where})"""
