"""Municipalities beside those most like them, whatever their state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import safe_divide
from sinopse.operators.current import current_with_catalog
from sinopse.operators.neighbours import nearest_points
from sinopse.plans._sql import LATEST_ILLITERACY_CTE, series_rows_cte, with_current
from sinopse.plans.kpi import ILLITERACY, illiteracy_latest
from sinopse.plans.states import context_upto_latest, rows_in_latest
from sinopse.session import materialize
from sinopse.sources.tables_io import read_replaced, replace_table

PEERS = 10
_CONTEXT = ("pobreza", "gini", "pib", "despesa_educacao", "populacao")
_MEASURES = ("pobreza", "gini", "pib", "despesa")


def _described(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """codigo, taxa and the four measures of every municipality that has them all.

    Money enters by its logarithm, so the unit it is counted in changes no distance."""
    latest = illiteracy_latest(obs, catalog)
    rows = materialize(current_with_catalog(obs, catalog, tema=[ILLITERACY, *_CONTEXT], nivel="municipio"))
    rates = rows_in_latest(rows.where(F.col("tema") == ILLITERACY), latest).groupBy("codigo").agg(F.max(F.col("valor") / 100.0).alias("taxa"))
    context = context_upto_latest(rows.where(F.col("segmento") == "total"), latest, _CONTEXT)
    per_head = safe_divide("despesa_educacao", "populacao")
    return rates.join(context, "codigo").select(
        "codigo", "taxa", "pobreza", "gini",
        F.when(F.col("pib") > 0, F.log("pib")).alias("pib"),
        F.when(per_head > 0, F.log(per_head)).alias("despesa"),
    ).dropna()


def compare_with_peers(obs: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Each municipality's illiteracy beside that of the ten most like it in poverty,
    inequality, GDP and education spend per head.

    Each measure counts in units of its standard deviation; one that is the same
    everywhere is left out. The pairs (codigo, par, distancia) are written to the
    table at ``path``. pares counts a municipality's peers, media_pares is the mean of
    their rates, diferenca how far its own lies above it, and melhores counts peers
    with a lower rate."""
    places = materialize(_described(obs, catalog))
    spread = places.agg(*(F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(m) for m in _MEASURES)).first()
    scaled = [F.col(m) / spread[m] for m in _MEASURES if spread[m]] or [F.lit(0.0)]
    nearest = nearest_points(places.select(F.col("codigo").alias("id"), F.array(*scaled).alias("place")), PEERS)
    replace_table(nearest.select(F.col("id").alias("codigo"), F.col("other").alias("par"), F.col("distance").alias("distancia")), path)
    peers = read_replaced(obs.sparkSession, path)
    rates = places.select("codigo", "taxa")
    peer_rates = peers.join(rates.select(F.col("codigo").alias("par"), F.col("taxa").alias("taxa_par")), "par")
    compared = rates.join(peer_rates, "codigo", "left").groupBy("codigo", "taxa").agg(
        F.count("par").alias("pares"), F.avg("taxa_par").alias("media_pares"), F.count_if(F.col("taxa_par") < F.col("taxa")).alias("melhores")
    )
    return compared.select("codigo", "taxa", "pares", "media_pares", (F.col("taxa") - F.col("media_pares")).alias("diferenca"), "melhores")


COMPARE_WITH_PEERS_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("b", "s.tema = 'analfabetismo' AND s.nivel = 'municipio'"),
    series_rows_cte("ctx", "s.nivel = 'municipio' AND s.segmento = 'total'"),
    "r AS (SELECT codigo, max(valor / 100) AS taxa FROM b, lat WHERE ano = lat.l GROUP BY codigo)",
    "v AS (SELECT codigo, tema, arg_max(valor, ano) AS v FROM ctx, lat WHERE valor IS NOT NULL AND ano <= lat.l GROUP BY codigo, tema)",
    """w AS (SELECT codigo, max(v) FILTER (WHERE tema = 'pobreza') AS a, max(v) FILTER (WHERE tema = 'gini') AS g, max(v) FILTER (WHERE tema = 'pib') AS p,
                max(v) FILTER (WHERE tema = 'despesa_educacao') / NULLIF(max(v) FILTER (WHERE tema = 'populacao'), 0) AS d FROM v GROUP BY codigo)""",
    """m AS (SELECT codigo, taxa, a, g, ln(CASE WHEN p > 0 THEN p END) AS p, ln(CASE WHEN d > 0 THEN d END) AS d FROM r JOIN w USING (codigo)
         WHERE taxa IS NOT NULL AND a IS NOT NULL AND g IS NOT NULL AND p > 0 AND d > 0)""",
    "s AS (SELECT stddev_pop(a) AS sa, stddev_pop(g) AS sg, stddev_pop(p) AS sp, stddev_pop(d) AS sd FROM m)",
    """z AS (SELECT codigo, taxa, coalesce(a / NULLIF(sa, 0), 0) AS a, coalesce(g / NULLIF(sg, 0), 0) AS g,
                coalesce(p / NULLIF(sp, 0), 0) AS p, coalesce(d / NULLIF(sd, 0), 0) AS d FROM m, s)""",
    """n AS (SELECT x.codigo, y.taxa AS outra, row_number() OVER (PARTITION BY x.codigo
                ORDER BY (x.a - y.a) ** 2 + (x.g - y.g) ** 2 + (x.p - y.p) ** 2 + (x.d - y.d) ** 2, y.codigo) AS posicao
         FROM z x JOIN z y ON x.codigo <> y.codigo)""",
) + """SELECT z.codigo, z.taxa, count(n.outra) AS pares, avg(n.outra) AS media_pares, z.taxa - avg(n.outra) AS diferenca,
    count(*) FILTER (WHERE n.outra < z.taxa) AS melhores
FROM z LEFT JOIN n ON n.codigo = z.codigo AND n.posicao <= 10 GROUP BY z.codigo, z.taxa"""
