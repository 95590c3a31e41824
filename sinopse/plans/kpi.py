"""Latest-versus-previous-year cards.

A card compares the rate of the latest year L of the whole illiteracy table
with the year L - 1. L is fixed on the unfiltered table first, so a series
that ends before L shows NULL, never its own last value. "Previous" means
exactly L - 1, not the previous available year: after a gap the change is
NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import format_trend, relative_change, split_by_sign
from sinopse.functions.labels import SEGMENT_ALIASES
from sinopse.operators.current import current_with_catalog, latest_year, latest_year_by
from sinopse.operators.fixed import attach_global
from sinopse.plans._sql import LATEST_ILLITERACY_CTE, series_rows_cte, trend_sql, with_current
from sinopse.session import materialize

ILLITERACY = "analfabetismo"
GENDER_SEGMENTS = ("homens", "mulheres")
RACE_SEGMENTS = ("brancos", "pretos_pardos")


def illiteracy_latest(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row, column ano_atual: the latest year of all illiteracy series.

    Reports attach it in several places (to filter the scan and to label the
    result); it is written once so the history is scanned for it once."""
    return materialize(latest_year(obs, catalog, "ano_atual", tema=ILLITERACY))


def rate_pair(rows: DataFrame, latest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of valor/100 in year L (taxa_atual) and in L - 1 (taxa_anterior)
    per key; NULL when a year has no non-NULL value."""
    tagged = attach_global(rows, latest)
    is_latest = F.col("ano") == F.col("ano_atual")
    is_previous = F.col("ano") == F.col("ano_atual") - 1
    return tagged.groupBy(*keys).agg(
        F.sum(F.when(is_latest, F.col("valor") / 100.0)).alias("taxa_atual"),
        F.sum(F.when(is_previous, F.col("valor") / 100.0)).alias("taxa_anterior"),
    )


def card_columns(current: str = "taxa_atual", previous: str = "taxa_anterior") -> list:
    """variacao, alta, queda and tendencia from the two rates."""
    change = relative_change(current, previous)
    rise, fall = split_by_sign(change)
    return [
        change.alias("variacao"),
        rise.alias("alta"),
        fall.alias("queda"),
        format_trend(change).alias("tendencia"),
    ]


def kpi_national(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """National illiteracy card: one row."""
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="pais", segmento="total")
    pair = attach_global(rate_pair(rows, latest), latest)
    return pair.select(
        F.col("ano_atual").cast("int").alias("ano_atual"),
        "taxa_atual",
        (F.col("ano_atual") - 1).cast("int").alias("ano_anterior"),
        "taxa_anterior",
        *card_columns(),
    )


def kpi_by_segment(obs: DataFrame, catalog: DataFrame, segments: Sequence[str]) -> DataFrame:
    """The national card per segment series; one row per listed segment,
    present even when its series has no value."""
    spark = obs.sparkSession
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="pais", segmento=list(segments))
    pair = rate_pair(rows, latest, ["segmento"])
    spine = spark.createDataFrame(
        [(s, SEGMENT_ALIASES.get(s, s)) for s in segments], "segmento string, apelido string"
    )
    card = attach_global(spine.join(pair, "segmento", "left"), latest)
    return card.select(
        "segmento",
        "apelido",
        F.col("ano_atual").cast("int").alias("ano_atual"),
        "taxa_atual",
        (F.col("ano_atual") - 1).cast("int").alias("ano_anterior"),
        "taxa_anterior",
        *card_columns(),
    )


def kpi_by_gender(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    return kpi_by_segment(obs, catalog, GENDER_SEGMENTS)


def kpi_by_race(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    return kpi_by_segment(obs, catalog, RACE_SEGMENTS)


def kpi_by_state_gender(obs: DataFrame, catalog: DataFrame, territories: DataFrame) -> DataFrame:
    """Card per state and gender; every state row of the territories appears
    with both segments, with or without data."""
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(
        obs, catalog, tema=ILLITERACY, nivel="estado", segmento=list(GENDER_SEGMENTS)
    )
    pair = rate_pair(rows, latest, ["codigo", "segmento"])
    states = territories.where(F.col("nivel") == "estado").select(
        F.col("territorio_id").alias("codigo"), "sigla"
    )
    # Each state row carries both segments: a fixed two-element explode.
    spine = states.withColumn("segmento", F.explode(F.array(*(F.lit(s) for s in GENDER_SEGMENTS))))
    card = spine.join(pair, ["codigo", "segmento"], "left")
    return card.select("codigo", "sigla", "segmento", "taxa_atual", "taxa_anterior", *card_columns())


def kpi_all_places(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Card for every series and place at once, in the series' own unit.

    L is taken per tema. The history is clustered by (serie_id, codigo) before
    the merge, so the per-place aggregate that follows needs no new shuffle.
    """
    rows = current_with_catalog(obs, catalog, cluster_by=("serie_id", "codigo"))
    tagged = rows.join(latest_year_by(obs, catalog, "tema"), "tema")
    card = tagged.groupBy("serie_id", "codigo").agg(
        F.max("ano_atual").alias("ano_atual"),
        F.max(F.when(F.col("ano") == F.col("ano_atual"), F.col("valor"))).alias("atual"),
        F.max(F.when(F.col("ano") == F.col("ano_atual") - 1, F.col("valor"))).alias("anterior"),
    )
    change = relative_change("atual", "anterior")
    rise, fall = split_by_sign(change)
    return card.select(
        "serie_id",
        "codigo",
        F.col("ano_atual").cast("int").alias("ano_atual"),
        "atual",
        "anterior",
        change.alias("variacao"),
        rise.alias("alta"),
        fall.alias("queda"),
    )


_CARD_TAIL = f"""v AS variacao, CASE WHEN v >= 0 THEN v END AS alta, CASE WHEN v < 0 THEN v END AS queda,
    {trend_sql('v')} AS tendencia"""

KPI_NATIONAL_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'pais' AND s.segmento = 'total'"),
    """agg AS (SELECT sum(CASE WHEN b.ano = lat.l THEN b.valor / 100 END) AS taxa_atual,
                  sum(CASE WHEN b.ano = lat.l - 1 THEN b.valor / 100 END) AS taxa_anterior
           FROM base b, lat)""",
) + f"""SELECT CAST(l AS INTEGER) AS ano_atual, taxa_atual, CAST(l - 1 AS INTEGER) AS ano_anterior, taxa_anterior,
    {_CARD_TAIL}
FROM (SELECT *, (taxa_atual - taxa_anterior) / NULLIF(taxa_anterior, 0) AS v FROM agg, lat)"""


def _segment_card_sql(segments: Sequence[str]) -> str:
    listed = ", ".join(f"('{s}', '{SEGMENT_ALIASES[s]}')" for s in segments)
    return with_current(
        LATEST_ILLITERACY_CTE,
        series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'pais'"),
        f"spine(segmento, apelido) AS (VALUES {listed})",
        """agg AS (SELECT b.segmento, sum(CASE WHEN b.ano = lat.l THEN b.valor / 100 END) AS taxa_atual,
                  sum(CASE WHEN b.ano = lat.l - 1 THEN b.valor / 100 END) AS taxa_anterior
           FROM base b, lat GROUP BY b.segmento)""",
    ) + f"""SELECT segmento, apelido, CAST(l AS INTEGER) AS ano_atual, taxa_atual,
    CAST(l - 1 AS INTEGER) AS ano_anterior, taxa_anterior, {_CARD_TAIL}
FROM (SELECT sp.*, a.taxa_atual, a.taxa_anterior, lat.l,
             (a.taxa_atual - a.taxa_anterior) / NULLIF(a.taxa_anterior, 0) AS v
      FROM spine sp LEFT JOIN agg a USING (segmento) CROSS JOIN lat)"""


KPI_BY_GENDER_SQL = _segment_card_sql(GENDER_SEGMENTS)
KPI_BY_RACE_SQL = _segment_card_sql(RACE_SEGMENTS)

KPI_BY_STATE_GENDER_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'estado' AND s.segmento IN ('homens', 'mulheres')"),
    """agg AS (SELECT b.codigo, b.segmento, sum(CASE WHEN b.ano = lat.l THEN b.valor / 100 END) AS taxa_atual,
                  sum(CASE WHEN b.ano = lat.l - 1 THEN b.valor / 100 END) AS taxa_anterior
           FROM base b, lat GROUP BY b.codigo, b.segmento)""",
    """spine AS (SELECT t.territorio_id AS codigo, t.sigla, g.segmento FROM territories t,
           (VALUES ('homens'), ('mulheres')) g(segmento) WHERE t.nivel = 'estado')""",
) + f"""SELECT codigo, sigla, segmento, taxa_atual, taxa_anterior, {_CARD_TAIL}
FROM (SELECT sp.*, a.taxa_atual, a.taxa_anterior,
             (a.taxa_atual - a.taxa_anterior) / NULLIF(a.taxa_anterior, 0) AS v
      FROM spine sp LEFT JOIN agg a USING (codigo, segmento))"""

KPI_ALL_PLACES_SQL = with_current(
    """lat AS (SELECT s.tema, max(c.ano) AS l FROM current_rows c JOIN series_catalog s USING (serie_id) GROUP BY s.tema)""",
    """agg AS (SELECT c.serie_id, c.codigo, max(lat.l) AS l,
                  max(CASE WHEN c.ano = lat.l THEN c.valor END) AS atual,
                  max(CASE WHEN c.ano = lat.l - 1 THEN c.valor END) AS anterior
           FROM current_rows c JOIN series_catalog s USING (serie_id) JOIN lat USING (tema)
           GROUP BY c.serie_id, c.codigo)""",
) + """SELECT serie_id, codigo, CAST(l AS INTEGER) AS ano_atual, atual, anterior, v AS variacao,
    CASE WHEN v >= 0 THEN v END AS alta, CASE WHEN v < 0 THEN v END AS queda
FROM (SELECT *, (atual - anterior) / NULLIF(anterior, 0) AS v FROM agg)"""
