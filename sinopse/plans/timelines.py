"""Timelines: the illiteracy rate per year with the latest year labelled
apart from the earlier ones. Missing years stay missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import label_period
from sinopse.operators.current import current_with_catalog
from sinopse.operators.fixed import attach_global
from sinopse.operators.ordering import dense_position
from sinopse.plans._sql import LATEST_ILLITERACY_CTE, series_rows_cte, with_current
from sinopse.plans.kpi import GENDER_SEGMENTS, ILLITERACY, RACE_SEGMENTS, illiteracy_latest
from sinopse.session import materialize


def _yearly(rows: DataFrame, latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    summed = rows.groupBy(*keys, "ano").agg(F.sum(F.col("valor") / 100.0).alias("taxa"))
    tagged = attach_global(summed, latest)
    return tagged.select(*keys, "ano", "taxa", label_period("ano", "ano_atual").alias("rotulo"))


def timeline_national(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="pais", segmento="total")
    return _yearly(rows, latest, [])


def timeline_single_segment(obs: DataFrame, catalog: DataFrame, segmento: str = "homens") -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="pais", segmento=segmento)
    return _yearly(rows, latest, [])


def timeline_by_segments(obs: DataFrame, catalog: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Yearly rate per segment; posicao ranks the segment series by their
    count of current rows ascending, ties by segment."""
    latest = illiteracy_latest(obs, catalog)
    rows = materialize(current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="pais", segmento=list(segments)))
    yearly = _yearly(rows, latest, ["segmento"])
    counts = rows.groupBy("segmento").agg(F.count(F.lit(1)).alias("linhas"))
    ranked = dense_position(counts, ["linhas", "segmento"]).select("segmento", "posicao")
    return yearly.join(ranked, "segmento").select(
        "segmento", "ano", "taxa", "rotulo", F.col("posicao").cast("int")
    )


def timeline_by_gender(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    return timeline_by_segments(obs, catalog, GENDER_SEGMENTS)


def timeline_by_race(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    return timeline_by_segments(obs, catalog, RACE_SEGMENTS)


def timeline_by_region(obs: DataFrame, catalog: DataFrame, territories: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="regiao", segmento="total")
    names = territories.select(F.col("territorio_id").alias("codigo"), F.rtrim("nome").alias("regiao"))
    tagged = attach_global(rows, latest).join(names, "codigo", "left")
    return tagged.select(
        "codigo",
        "regiao",
        "ano",
        (F.col("valor") / 100.0).alias("taxa"),
        label_period("ano", "ano_atual").alias("rotulo"),
    )


def timeline_by_place(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(
        obs, catalog, tema=ILLITERACY, segmento="total", nivel=["estado", "municipio"]
    )
    return attach_global(rows, latest).select(
        "serie_id",
        "nivel",
        "codigo",
        "ano",
        (F.col("valor") / 100.0).alias("taxa"),
        label_period("ano", "ano_atual").alias("rotulo"),
    )


_LABEL = "CASE WHEN ano = lat.l THEN 'Ano Atual' ELSE 'Anos Anteriores' END"

TIMELINE_NATIONAL_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'pais' AND s.segmento = 'total'"),
) + f"""SELECT ano, taxa, {_LABEL} AS rotulo
FROM (SELECT ano, sum(valor / 100) AS taxa FROM base GROUP BY ano) CROSS JOIN lat"""


def _single_segment_sql(segmento: str = "homens") -> str:
    return with_current(
        LATEST_ILLITERACY_CTE,
        series_rows_cte("base", f"s.tema = 'analfabetismo' AND s.nivel = 'pais' AND s.segmento = '{segmento}'"),
    ) + f"""SELECT ano, taxa, {_LABEL} AS rotulo
FROM (SELECT ano, sum(valor / 100) AS taxa FROM base GROUP BY ano) CROSS JOIN lat"""


TIMELINE_SINGLE_SEGMENT_SQL = _single_segment_sql()


def _segments_sql(segments: Sequence[str]) -> str:
    listed = ", ".join(f"'{s}'" for s in segments)
    return with_current(
        LATEST_ILLITERACY_CTE,
        series_rows_cte("base", f"s.tema = 'analfabetismo' AND s.nivel = 'pais' AND s.segmento IN ({listed})"),
        """ranked AS (SELECT segmento, CAST(row_number() OVER (ORDER BY count(*), segmento) AS INTEGER) AS posicao
               FROM base GROUP BY segmento)""",
    ) + f"""SELECT y.segmento, y.ano, y.taxa, {_LABEL} AS rotulo, r.posicao
FROM (SELECT segmento, ano, sum(valor / 100) AS taxa FROM base GROUP BY segmento, ano) y
JOIN ranked r USING (segmento) CROSS JOIN lat"""


TIMELINE_BY_GENDER_SQL = _segments_sql(GENDER_SEGMENTS)
TIMELINE_BY_RACE_SQL = _segments_sql(RACE_SEGMENTS)

TIMELINE_BY_REGION_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'regiao' AND s.segmento = 'total'"),
) + f"""SELECT b.codigo, rtrim(t.nome, ' ') AS regiao, b.ano, b.valor / 100 AS taxa, {_LABEL} AS rotulo
FROM base b LEFT JOIN territories t ON t.territorio_id = b.codigo CROSS JOIN lat"""

TIMELINE_BY_PLACE_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.segmento = 'total' AND s.nivel IN ('estado', 'municipio')"),
) + f"""SELECT serie_id, nivel, codigo, ano, valor / 100 AS taxa, {_LABEL} AS rotulo FROM base CROSS JOIN lat"""
