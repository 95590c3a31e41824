"""State reports: the map, the scatter, the scorecard and the state-level
enrichments of the illiteracy rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinopse.functions import label_period, safe_divide
from sinopse.operators.asof import asof_join
from sinopse.operators.current import current_with_catalog
from sinopse.operators.fixed import attach_fixed, attach_global
from sinopse.plans._sql import LATEST_ILLITERACY_CTE, series_rows_cte, with_current
from sinopse.plans.kpi import ILLITERACY, illiteracy_latest
from sinopse.session import materialize

# Measures of the comparison scatter, chosen by a parameter value.
POVERTY, GDP, DISPARITY = "1", "2", "3"
DEFAULT_X = "4 "
DEFAULT_SIZE = "3"

# Order of the scorecard measures.
SCORECARD_MEASURES = ("despesa", "total_despesa", "participacao", "populacao", "pib", "disparidade")

_CONTEXT_TEMAS = ("pobreza", "pib", "gini", "populacao", "despesa_educacao")


def state_totals(obs: DataFrame, catalog: DataFrame, temas: Sequence[str]) -> DataFrame:
    """Current rows of the state-level 'total' series of the given temas,
    written once: a report that reads several temas merges the history once
    and splits the (state-grain) result."""
    return materialize(current_with_catalog(obs, catalog, tema=list(temas), nivel="estado", segmento="total"))


def rows_in_latest(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of year L."""
    return attach_global(rows, latest).where(F.col("ano") == F.col("ano_atual"))


def state_rows_in_latest(obs: DataFrame, catalog: DataFrame, latest: DataFrame) -> DataFrame:
    rows = current_with_catalog(obs, catalog, tema=ILLITERACY, nivel="estado", segmento="total")
    return rows_in_latest(rows, latest)


def context_upto_latest(rows: DataFrame, latest: DataFrame, temas: Sequence[str] = _CONTEXT_TEMAS) -> DataFrame:
    """v(t) per place: the current valor of tema t in the latest year not after L
    with a non-NULL valor. One row per place, one column per tema; current rows
    of other temas are ignored."""
    known = attach_global(rows.where(F.col("tema").isin(list(temas))), latest).where(
        F.col("valor").isNotNull() & (F.col("ano") <= F.col("ano_atual"))
    )
    return known.groupBy("codigo").agg(
        *(
            F.max_by(F.when(F.col("tema") == t, F.col("valor")), F.when(F.col("tema") == t, F.col("ano"))).alias(t)
            for t in temas
        )
    )


def _measure(choice: str, for_size: bool) -> Column:
    if choice == POVERTY:
        return F.col("pobreza") / 100.0 if for_size else F.col("pobreza")
    if choice == GDP:
        return F.col("pib")
    if choice == DISPARITY:
        return F.col("gini") * F.col("populacao")
    return safe_divide("despesa_educacao", "populacao")


def state_heat_table(obs: DataFrame, catalog: DataFrame, territories: DataFrame) -> DataFrame:
    latest = illiteracy_latest(obs, catalog)
    rates = state_rows_in_latest(obs, catalog, latest).groupBy("codigo").agg(
        F.sum(F.col("valor") / 100.0).alias("taxa")
    )
    names = territories.select(F.col("territorio_id").alias("codigo"), "sigla", "nome")
    rated = rates.join(names, "codigo", "left")
    scaled = attach_global(rated, {"lo": F.min("taxa"), "hi": F.max("taxa")})
    return scaled.select(
        "codigo", "sigla", "nome", "taxa", safe_divide(F.col("taxa") - F.col("lo"), F.col("hi") - F.col("lo")).alias("escala")
    )


def _state_region_names(territories: DataFrame) -> DataFrame:
    regions = territories.select(
        F.col("territorio_id").cast("int").alias("codigo_regiao"), F.trim("nome").alias("regiao")
    )
    states = territories.select(F.col("territorio_id").alias("codigo"), "sigla", "codigo_regiao")
    return states.join(regions, "codigo_regiao", "left").select("codigo", "sigla", "regiao")


def state_comparison(
    obs: DataFrame, catalog: DataFrame, territories: DataFrame, x: str = DEFAULT_X, tamanho: str = DEFAULT_SIZE
) -> DataFrame:
    """Per state in L: rate, the chosen x and size measures, and the means
    of rate and x over all states."""
    latest = illiteracy_latest(obs, catalog)
    rows = state_totals(obs, catalog, (ILLITERACY, *_CONTEXT_TEMAS))
    base = rows_in_latest(rows.where(F.col("tema") == ILLITERACY), latest).select(
        "codigo", (F.col("valor") / 100.0).alias("taxa")
    )
    context = context_upto_latest(rows, latest)
    points = base.join(context, "codigo", "left").select(
        "codigo", "taxa", _measure(x, False).alias("eixo_x"), _measure(tamanho, True).alias("tamanho")
    )
    named = points.join(_state_region_names(territories), "codigo", "left")
    with_means = attach_global(named, {"media_taxa": F.avg("taxa"), "media_x": F.avg("eixo_x")})
    return with_means.select("codigo", "sigla", "regiao", "taxa", "eixo_x", "tamanho", "media_taxa", "media_x")


def state_scorecard(obs: DataFrame, catalog: DataFrame, territories: DataFrame) -> DataFrame:
    """Six latest-year measures per state, in long form with their position."""
    latest = illiteracy_latest(obs, catalog)
    rows = state_totals(obs, catalog, ("despesa_educacao", "pib", "gini", "populacao"))
    spend = rows_in_latest(rows.where(F.col("tema") == "despesa_educacao"), latest)
    spend = spend.groupBy("codigo").agg(F.sum("valor").alias("despesa"))
    context = context_upto_latest(rows, latest, ("pib", "gini", "populacao"))
    states = territories.where(F.col("nivel") == "estado").select(F.col("territorio_id").alias("codigo"), "sigla")
    wide = states.join(spend, "codigo", "left").join(context, "codigo", "left")
    wide = attach_global(wide, {"total_despesa": F.sum("despesa")})
    measures = wide.select(
        "codigo",
        "sigla",
        F.col("despesa").cast("double").alias("despesa"),
        F.col("total_despesa").cast("double").alias("total_despesa"),
        safe_divide("despesa", "total_despesa").alias("participacao"),
        F.col("populacao").cast("double").alias("populacao"),
        F.col("pib").cast("double").alias("pib"),
        (F.col("gini") * F.col("populacao")).alias("disparidade"),
    )
    long = measures.unpivot(["codigo", "sigla"], list(SCORECARD_MEASURES), "medida", "valor")
    order = F.array_position(F.array(*(F.lit(m) for m in SCORECARD_MEASURES)), F.col("medida"))
    return long.select("codigo", "sigla", "medida", order.cast("int").alias("posicao"), "valor")


def enrich_state_indicators(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Poverty, Gini, spend and population of the same state and year beside
    each state illiteracy row, in one grouping pass (no joins)."""
    temas = [ILLITERACY, "pobreza", "gini", "despesa_educacao", "populacao"]
    rows = current_with_catalog(obs, catalog, tema=temas, nivel="estado", segmento="total")

    def pick(t: str) -> Column:
        return F.max(F.when(F.col("tema") == t, F.col("valor")))

    grouped = rows.groupBy("codigo", "ano").agg(
        F.count(F.when(F.col("tema") == ILLITERACY, 1)).alias("__base"),
        pick(ILLITERACY).alias("taxa"),
        pick("pobreza").alias("pobreza"),
        pick("gini").alias("gini"),
        pick("despesa_educacao").alias("despesa"),
        pick("populacao").alias("populacao"),
    )
    return grouped.where(F.col("__base") > 0).drop("__base")


def asof_gdp_by_state(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = state_totals(obs, catalog, (ILLITERACY, "pib"))
    base = rows.where(F.col("tema") == ILLITERACY).select("codigo", "ano")
    gdp = rows.where(F.col("tema") == "pib").select("codigo", "ano", "valor")
    return asof_join(base, gdp, ["codigo"], "ano", {"pib": "valor"}, "ano_pib").select("codigo", "ano", "ano_pib", "pib")


def absolute_disparity(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = state_totals(obs, catalog, ("gini", "populacao"))
    gini = rows.where(F.col("tema") == "gini").select("codigo", "ano", F.col("valor").alias("gini"))
    pop = rows.where(F.col("tema") == "populacao").select("codigo", "ano", "valor")
    joined = asof_join(gini, pop, ["codigo"], "ano", {"populacao": "valor"}, "ano_populacao")
    return joined.select(
        "codigo", "ano", "gini", "ano_populacao", "populacao", (F.col("gini") * F.col("populacao")).alias("disparidade")
    )


def spend_share_by_label(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each state's spend over the total of its period label: the latest
    year has its own total, all earlier years share one."""
    latest = illiteracy_latest(obs, catalog)
    rows = current_with_catalog(obs, catalog, tema="despesa_educacao", nivel="estado")
    labelled = attach_global(rows, latest).select(
        "codigo", "ano", label_period("ano", "ano_atual").alias("rotulo"), "valor"
    )
    totals = attach_fixed(labelled, ["rotulo"], {"total": F.sum("valor")})
    return totals.select("codigo", "ano", "rotulo", "valor", "total", safe_divide("valor", "total").alias("participacao"))


_STATE_V = """v AS (SELECT codigo,
        arg_max(valor, ano) FILTER (WHERE tema = 'pobreza') AS pobreza,
        arg_max(valor, ano) FILTER (WHERE tema = 'pib') AS pib,
        arg_max(valor, ano) FILTER (WHERE tema = 'gini') AS gini,
        arg_max(valor, ano) FILTER (WHERE tema = 'populacao') AS populacao,
        arg_max(valor, ano) FILTER (WHERE tema = 'despesa_educacao') AS despesa_educacao
    FROM ctx, lat WHERE valor IS NOT NULL AND ano <= lat.l GROUP BY codigo)"""

STATE_HEAT_TABLE_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'estado' AND s.segmento = 'total'"),
    "r AS (SELECT codigo, sum(valor / 100) AS taxa FROM base, lat WHERE ano = lat.l GROUP BY codigo)",
    "m AS (SELECT min(taxa) AS lo, max(taxa) AS hi FROM r)",
) + """SELECT r.codigo, t.sigla, t.nome, r.taxa, (r.taxa - m.lo) / NULLIF(m.hi - m.lo, 0) AS escala
FROM r LEFT JOIN territories t ON t.territorio_id = r.codigo CROSS JOIN m"""

STATE_COMPARISON_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'estado' AND s.segmento = 'total'"),
    series_rows_cte("ctx", "s.nivel = 'estado' AND s.segmento = 'total' AND s.tema IN ('pobreza', 'pib', 'gini', 'populacao', 'despesa_educacao')"),
    _STATE_V,
    """p AS (SELECT b.codigo, b.valor / 100 AS taxa, v.despesa_educacao / NULLIF(v.populacao, 0) AS eixo_x,
                v.gini * v.populacao AS tamanho
         FROM base b CROSS JOIN lat LEFT JOIN v USING (codigo) WHERE b.ano = lat.l)""",
) + """SELECT p.codigo, st.sigla, trim(rg.nome, ' ') AS regiao, p.taxa, p.eixo_x, p.tamanho,
    avg(p.taxa) OVER () AS media_taxa, avg(p.eixo_x) OVER () AS media_x
FROM p LEFT JOIN territories st ON st.territorio_id = p.codigo
LEFT JOIN territories rg ON rg.territorio_id = st.codigo_regiao"""

STATE_SCORECARD_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("sp", "s.tema = 'despesa_educacao' AND s.nivel = 'estado' AND s.segmento = 'total'"),
    series_rows_cte("ctx", "s.nivel = 'estado' AND s.segmento = 'total' AND s.tema IN ('pobreza', 'pib', 'gini', 'populacao', 'despesa_educacao')"),
    _STATE_V,
    "d AS (SELECT codigo, sum(valor) AS despesa FROM sp, lat WHERE ano = lat.l GROUP BY codigo)",
    """w AS (SELECT t.territorio_id AS codigo, t.sigla, d.despesa, v.populacao, v.pib, v.gini
         FROM territories t LEFT JOIN d ON d.codigo = t.territorio_id LEFT JOIN v ON v.codigo = t.territorio_id
         WHERE t.nivel = 'estado')""",
    "tot AS (SELECT sum(despesa) AS total_despesa FROM w)",
) + """SELECT codigo, sigla, medida, posicao, valor FROM (
    SELECT codigo, sigla, 'despesa' AS medida, 1 AS posicao, despesa AS valor FROM w
    UNION ALL SELECT codigo, sigla, 'total_despesa', 2, total_despesa FROM w, tot
    UNION ALL SELECT codigo, sigla, 'participacao', 3, despesa / NULLIF(total_despesa, 0) FROM w, tot
    UNION ALL SELECT codigo, sigla, 'populacao', 4, populacao FROM w
    UNION ALL SELECT codigo, sigla, 'pib', 5, pib FROM w
    UNION ALL SELECT codigo, sigla, 'disparidade', 6, gini * populacao FROM w)"""

ENRICH_STATE_INDICATORS_SQL = with_current(
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'estado' AND s.segmento = 'total'"),
    series_rows_cte("ctx", "s.nivel = 'estado' AND s.segmento = 'total'"),
) + """SELECT b.codigo, b.ano, b.valor AS taxa,
    (SELECT max(valor) FROM ctx WHERE ctx.codigo = b.codigo AND ctx.ano = b.ano AND tema = 'pobreza') AS pobreza,
    (SELECT max(valor) FROM ctx WHERE ctx.codigo = b.codigo AND ctx.ano = b.ano AND tema = 'gini') AS gini,
    (SELECT max(valor) FROM ctx WHERE ctx.codigo = b.codigo AND ctx.ano = b.ano AND tema = 'despesa_educacao') AS despesa,
    (SELECT max(valor) FROM ctx WHERE ctx.codigo = b.codigo AND ctx.ano = b.ano AND tema = 'populacao') AS populacao
FROM base b"""

ASOF_GDP_BY_STATE_SQL = with_current(
    series_rows_cte("base", "s.tema = 'analfabetismo' AND s.nivel = 'estado' AND s.segmento = 'total'"),
    series_rows_cte("g", "s.tema = 'pib' AND s.nivel = 'estado' AND c.valor IS NOT NULL"),
) + """SELECT b.codigo, b.ano,
    (SELECT max(g.ano) FROM g WHERE g.codigo = b.codigo AND g.ano <= b.ano) AS ano_pib,
    (SELECT arg_max(g.valor, g.ano) FROM g WHERE g.codigo = b.codigo AND g.ano <= b.ano) AS pib
FROM base b"""

ABSOLUTE_DISPARITY_SQL = with_current(
    series_rows_cte("base", "s.tema = 'gini' AND s.nivel = 'estado'"),
    series_rows_cte("p", "s.tema = 'populacao' AND s.nivel = 'estado' AND c.valor IS NOT NULL"),
    """j AS (SELECT b.codigo, b.ano, b.valor AS gini,
        (SELECT max(p.ano) FROM p WHERE p.codigo = b.codigo AND p.ano <= b.ano) AS ano_populacao,
        (SELECT arg_max(p.valor, p.ano) FROM p WHERE p.codigo = b.codigo AND p.ano <= b.ano) AS populacao
    FROM base b)""",
) + "SELECT codigo, ano, gini, ano_populacao, populacao, gini * populacao AS disparidade FROM j"

SPEND_SHARE_BY_LABEL_SQL = with_current(
    LATEST_ILLITERACY_CTE,
    series_rows_cte("base", "s.tema = 'despesa_educacao' AND s.nivel = 'estado'"),
    "r AS (SELECT codigo, ano, CASE WHEN ano = lat.l THEN 'Ano Atual' ELSE 'Anos Anteriores' END AS rotulo, valor FROM base, lat)",
) + """SELECT codigo, ano, rotulo, valor, total, valor / NULLIF(total, 0) AS participacao
FROM (SELECT *, sum(valor) OVER (PARTITION BY rotulo) AS total FROM r)"""
