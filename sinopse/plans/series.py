"""Series-level views: labels, the latest-year slice, the stacked base rows
of the indicator table and the segment pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import fixed_width_label, label_period, offset_axis, period_to_date, sex_code, trim_label
from sinopse.functions.labels import SEGMENT_ALIASES, alias_members
from sinopse.operators.current import current_observations, current_with_catalog
from sinopse.operators.fixed import attach_global
from sinopse.plans._sql import LATEST_ILLITERACY_CTE, series_rows_cte, with_current
from sinopse.plans.kpi import ILLITERACY, illiteracy_latest

SEGMENT_COLUMNS = ("homens", "mulheres", "brancos", "pretos_pardos")


def series_display_labels(catalog: DataFrame) -> DataFrame:
    rotulo = trim_label("tipo_indicador")
    is_segment = (F.col("tema") == ILLITERACY) & (F.col("nivel") == "pais")
    apelido = F.when(is_segment, alias_members("segmento", SEGMENT_ALIASES))
    apelido = F.when(is_segment & F.col("segmento").isin(list(SEGMENT_ALIASES)), apelido).otherwise(rotulo)
    return catalog.select(
        "serie_id",
        rotulo.alias("rotulo"),
        fixed_width_label("tipo_indicador", 50).alias("rotulo_fixo"),
        apelido.alias("apelido"),
        sex_code("segmento").alias("sexo"),
    )


def filter_latest_period(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current illiteracy rows of the latest year of the whole illiteracy
    table; a series that ends earlier gives no rows."""
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, payload=("sigla", "local", "valor"), tema=ILLITERACY)
    kept = attach_global(rows, latest).where(F.col("ano") == F.col("ano_atual"))
    return kept.select("serie_id", "codigo", "ano", "sigla", "local", "valor")


def latest_year_values(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every current row tagged with the dashboard's period columns, all
    measured against the latest illiteracy year."""
    latest = illiteracy_latest(obs, catalog)
    cur = current_observations(obs, payload=("valor",)).join(catalog.select("serie_id", "segmento"), "serie_id", "left")
    tagged = attach_global(cur, latest)
    rate = F.col("valor") / 100.0
    return tagged.select(
        "serie_id",
        "codigo",
        "ano",
        "valor",
        label_period("ano", "ano_atual").alias("rotulo"),
        F.when(F.col("ano") == F.col("ano_atual"), rate).alias("taxa_atual"),
        F.when(F.col("ano") == F.col("ano_atual") - 1, rate).alias("taxa_anterior"),
        period_to_date("ano").alias("data_referencia"),
        offset_axis("segmento", "ano").alias("eixo"),
        sex_code("segmento").alias("sexo"),
    )


def stack_series(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Illiteracy rows of country, region and state under one label column."""
    rows = current_with_catalog(
        obs, catalog, payload=("sigla", "local", "valor"), tema=ILLITERACY, nivel=["pais", "regiao", "estado"]
    )
    labels = catalog.select("serie_id", trim_label("tipo_indicador").alias("tipo_indicador"))
    return rows.join(labels, "serie_id").select(
        "tipo_indicador", "nivel", "segmento", "serie_id", "codigo", "ano", "sigla", "local", "valor"
    )


def pivot_segments(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The four national segment series side by side, one row per year."""
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="pais", segmento=list(SEGMENT_COLUMNS))
    return rows.groupBy("ano").agg(
        *(F.max(F.when(F.col("segmento") == s, F.col("valor"))).alias(s) for s in SEGMENT_COLUMNS)
    )


SERIES_DISPLAY_LABELS_SQL = """SELECT serie_id, rtrim(tipo_indicador, ' ') AS rotulo,
    rpad(rtrim(tipo_indicador, ' '), 50, ' ') AS rotulo_fixo,
    CASE WHEN tema = 'analfabetismo' AND nivel = 'pais' AND segmento = 'homens' THEN 'Homens'
         WHEN tema = 'analfabetismo' AND nivel = 'pais' AND segmento = 'mulheres' THEN 'Mulheres'
         WHEN tema = 'analfabetismo' AND nivel = 'pais' AND segmento = 'brancos' THEN 'Brancos'
         WHEN tema = 'analfabetismo' AND nivel = 'pais' AND segmento = 'pretos_pardos' THEN 'Pretos e pardos'
         ELSE rtrim(tipo_indicador, ' ') END AS apelido,
    CASE segmento WHEN 'homens' THEN 'H' WHEN 'mulheres' THEN 'M' ELSE 'A' END AS sexo
FROM series_catalog"""

FILTER_LATEST_PERIOD_SQL = with_current(
    LATEST_ILLITERACY_CTE, series_rows_cte("base", "s.tema = 'analfabetismo'")
) + "SELECT serie_id, codigo, ano, sigla, local, valor FROM base, lat WHERE ano = lat.l"

LATEST_YEAR_VALUES_SQL = with_current(LATEST_ILLITERACY_CTE) + """SELECT c.serie_id, c.codigo, c.ano, c.valor,
    CASE WHEN c.ano = lat.l THEN 'Ano Atual' ELSE 'Anos Anteriores' END AS rotulo,
    CASE WHEN c.ano = lat.l THEN c.valor / 100 END AS taxa_atual,
    CASE WHEN c.ano = lat.l - 1 THEN c.valor / 100 END AS taxa_anterior,
    make_date(c.ano, 1, 1) AS data_referencia,
    CAST(CASE s.segmento WHEN 'homens' THEN c.ano + 320 WHEN 'mulheres' THEN c.ano + 400 END AS INTEGER) AS eixo,
    CASE s.segmento WHEN 'homens' THEN 'H' WHEN 'mulheres' THEN 'M' ELSE 'A' END AS sexo
FROM current_rows c LEFT JOIN series_catalog s USING (serie_id) CROSS JOIN lat"""

STACK_SERIES_SQL = with_current(
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel IN ('pais', 'regiao', 'estado')")
) + """SELECT rtrim(s.tipo_indicador, ' ') AS tipo_indicador, b.nivel, b.segmento, b.serie_id, b.codigo, b.ano,
    b.sigla, b.local, b.valor FROM base b JOIN series_catalog s USING (serie_id)"""

PIVOT_SEGMENTS_SQL = with_current(
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'pais' AND s.segmento IN ('homens', 'mulheres', 'brancos', 'pretos_pardos')")
) + """SELECT ano, max(valor) FILTER (WHERE segmento = 'homens') AS homens,
    max(valor) FILTER (WHERE segmento = 'mulheres') AS mulheres,
    max(valor) FILTER (WHERE segmento = 'brancos') AS brancos,
    max(valor) FILTER (WHERE segmento = 'pretos_pardos') AS pretos_pardos
FROM base GROUP BY ano"""
