"""Municipal reports: one map, scatter and share per state.

Per-state figures (scale bounds, means, totals) are grouped aggregates
joined back on the state code, never windows partitioned by state: one
state may hold a large share of all municipalities, and a grouped
aggregate combines partial results map-side while a window would load the
whole state into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import safe_divide
from sinopse.operators.current import current_with_catalog
from sinopse.operators.fixed import attach_fixed
from sinopse.plans._sql import LATEST_ILLITERACY_CTE, series_rows_cte, with_current
from sinopse.plans.kpi import ILLITERACY, illiteracy_latest
from sinopse.plans.states import context_upto_latest, rows_in_latest
from sinopse.session import materialize


def _state_of(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    codes = municipalities.select(F.col("municipio_id").alias("codigo"), "codigo_uf")
    return df.join(codes, "codigo", "left")


def _rows_in_latest(obs: DataFrame, catalog: DataFrame, latest: DataFrame, tema: str) -> DataFrame:
    return rows_in_latest(current_with_catalog(obs, catalog, tema=tema, nivel="municipio"), latest)


def municipal_heat_by_state(obs: DataFrame, catalog: DataFrame, municipalities: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    rows = _rows_in_latest(obs, catalog, latest, ILLITERACY).groupBy("codigo").agg(
        F.max(F.col("valor") / 100.0).alias("taxa")
    )
    placed = _state_of(rows, municipalities)
    scaled = attach_fixed(placed, ["codigo_uf"], {"lo": F.min("taxa"), "hi": F.max("taxa")})
    return scaled.select(
        "codigo", "codigo_uf", "taxa", safe_divide(F.col("taxa") - F.col("lo"), F.col("hi") - F.col("lo")).alias("escala")
    )


def municipal_comparison_by_state(obs: DataFrame, catalog: DataFrame, municipalities: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    context_temas = ("despesa_educacao", "populacao", "gini")
    rows = materialize(current_with_catalog(obs, catalog, tema=[ILLITERACY, *context_temas], nivel="municipio"))
    base = rows_in_latest(rows.where(F.col("tema") == ILLITERACY), latest).groupBy("codigo").agg(
        F.max(F.col("valor") / 100.0).alias("taxa")
    )
    context = context_upto_latest(rows.where(F.col("segmento") == "total"), latest, context_temas)
    points = base.join(context, "codigo", "left").select(
        "codigo",
        "taxa",
        safe_divide("despesa_educacao", "populacao").alias("eixo_x"),
        (F.col("gini") * F.col("populacao")).alias("tamanho"),
    )
    placed = _state_of(points, municipalities)
    means = attach_fixed(placed, ["codigo_uf"], {"media_taxa": F.avg("taxa"), "media_x": F.avg("eixo_x")})
    return means.select("codigo", "codigo_uf", "taxa", "eixo_x", "tamanho", "media_taxa", "media_x")


def municipal_spend_share(obs: DataFrame, catalog: DataFrame, municipalities: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    spend = _rows_in_latest(obs, catalog, latest, "despesa_educacao").groupBy("codigo").agg(
        F.max("valor").alias("valor")
    )
    placed = _state_of(spend, municipalities)
    totals = attach_fixed(placed, ["codigo_uf"], {"total_estado": F.sum("valor")})
    return totals.select(
        "codigo", "codigo_uf", "valor", "total_estado", safe_divide("valor", "total_estado").alias("participacao")
    )


def spend_total_by_region_year(
    obs: DataFrame, catalog: DataFrame, municipalities: DataFrame, territories: DataFrame
) -> DataFrame:
    rows = current_with_catalog(obs, catalog, tema="despesa_educacao", nivel="municipio")
    placed = _state_of(rows, municipalities)
    states = territories.where(F.col("nivel") == "estado").select(
        F.col("territorio_id").cast("int").alias("codigo_uf"), F.col("codigo_regiao").cast("int").alias("codigo_regiao")
    )
    regioned = placed.join(states, "codigo_uf", "left")
    return regioned.groupBy("codigo_regiao", "ano").agg(
        F.sum("valor").alias("soma"), F.count("valor").alias("municipios"), F.count(F.lit(1)).alias("linhas")
    )


_MUNI_UF = "LEFT JOIN municipalities m ON m.municipio_id = r.codigo"

MUNICIPAL_HEAT_BY_STATE_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("b", "s.tema = 'analfabetismo' AND s.nivel = 'municipio'"),
    "r AS (SELECT codigo, max(valor / 100) AS taxa FROM b, lat WHERE ano = lat.l GROUP BY codigo)",
    f"p AS (SELECT r.codigo, m.codigo_uf, r.taxa FROM r {_MUNI_UF})",
) + """SELECT codigo, codigo_uf, taxa, (taxa - lo) / NULLIF(hi - lo, 0) AS escala
FROM (SELECT *, min(taxa) OVER (PARTITION BY codigo_uf) AS lo, max(taxa) OVER (PARTITION BY codigo_uf) AS hi FROM p)"""

MUNICIPAL_COMPARISON_BY_STATE_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("b", "s.tema = 'analfabetismo' AND s.nivel = 'municipio'"),
    series_rows_cte("ctx", "s.nivel = 'municipio' AND s.segmento = 'total' AND s.tema IN ('despesa_educacao', 'populacao', 'gini')"),
    """v AS (SELECT codigo, arg_max(valor, ano) FILTER (WHERE tema = 'despesa_educacao') AS d,
                arg_max(valor, ano) FILTER (WHERE tema = 'populacao') AS pop,
                arg_max(valor, ano) FILTER (WHERE tema = 'gini') AS g
         FROM ctx, lat WHERE valor IS NOT NULL AND ano <= lat.l GROUP BY codigo)""",
    "r AS (SELECT codigo, max(valor / 100) AS taxa FROM b, lat WHERE ano = lat.l GROUP BY codigo)",
    f"""p AS (SELECT r.codigo, m.codigo_uf, r.taxa, v.d / NULLIF(v.pop, 0) AS eixo_x, v.g * v.pop AS tamanho
         FROM r LEFT JOIN v USING (codigo) {_MUNI_UF})""",
) + """SELECT codigo, codigo_uf, taxa, eixo_x, tamanho, avg(taxa) OVER (PARTITION BY codigo_uf) AS media_taxa,
    avg(eixo_x) OVER (PARTITION BY codigo_uf) AS media_x FROM p"""

MUNICIPAL_SPEND_SHARE_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("b", "s.tema = 'despesa_educacao' AND s.nivel = 'municipio'"),
    "r AS (SELECT codigo, max(valor) AS valor FROM b, lat WHERE ano = lat.l GROUP BY codigo)",
    f"p AS (SELECT r.codigo, m.codigo_uf, r.valor FROM r {_MUNI_UF})",
) + """SELECT codigo, codigo_uf, valor, total_estado, valor / NULLIF(total_estado, 0) AS participacao
FROM (SELECT *, sum(valor) OVER (PARTITION BY codigo_uf) AS total_estado FROM p)"""

SPEND_TOTAL_BY_REGION_YEAR_SQL = with_current(
    series_rows_cte("b", "s.tema = 'despesa_educacao' AND s.nivel = 'municipio'"),
) + """SELECT t.codigo_regiao, b.ano, sum(b.valor) AS soma, count(b.valor) AS municipios, count(*) AS linhas
FROM b LEFT JOIN municipalities m ON m.municipio_id = b.codigo
LEFT JOIN territories t ON t.territorio_id = m.codigo_uf AND t.nivel = 'estado'
GROUP BY t.codigo_regiao, b.ano"""
