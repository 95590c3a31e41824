"""The indicator table that feeds the dashboard: one row per current
illiteracy value at country, region and state level, with the segment
rates, poverty, Gini, spend, population and GDP of the same place beside it.

Same-year values are lined up by one grouping of all context series per
(level, place, year); population and GDP per head are taken as of the
latest year with a value (GDP series end earlier than the rates).
Abbreviations repeat across levels, so every match includes the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import period_to_date
from sinopse.operators.asof import asof_join
from sinopse.operators.current import current_with_catalog
from sinopse.plans.kpi import ILLITERACY
from sinopse.plans.population import TARGET_YEAR, project_growth
from sinopse.session import materialize

LEVELS = ("pais", "regiao", "estado")
PLACE = ["nivel", "codigo"]

# Output columns, in order.
INDICATOR_COLUMNS = (
    "ano", "sigla", "regiao", "estado", "valor",
    "valor_anl_negros_prados", "valor_anl_brancos", "valor_anl_homem", "valor_anl_mulher",
    "valor_pobreza", "valor_indice_gini", "valor_absoluto_disparidade", "valor_despesa_educacao",
    "tipo_indicador", "data_carga", "data_referencia", "valor_populacional", "valor_pib",
)


def population_by_level(series: DataFrame, counts: DataFrame) -> DataFrame:
    """(nivel, codigo, ano, valor): the population of states, regions and the country.

    A year's value comes from the population series, else from the municipal counts
    summed up; 2023 without either is projected from their growth. A municipality's
    code begins with its state's two digits, and those with the region's."""
    latest = counts.where(F.col("populacao").isNotNull()).groupBy("codigo_municipio", "ano").agg(
        F.max_by("populacao", "registro_id").alias("populacao")
    )
    code = F.col("codigo_municipio").cast("string")
    place = F.explode(F.array(
        F.struct(F.lit("estado").alias("nivel"), F.substring(code, 1, 2).try_cast("long").alias("codigo")),
        F.struct(F.lit("regiao").alias("nivel"), F.substring(code, 1, 1).try_cast("long").alias("codigo")),
        F.struct(F.lit("pais").alias("nivel"), F.lit(0).cast("long").alias("codigo")),
    ))
    summed = latest.select(place.alias("place"), F.col("ano").cast("int").alias("ano"), "populacao")
    summed = summed.groupBy("place.nivel", "place.codigo", "ano").agg(F.sum("populacao").cast("double").alias("soma"))
    known = series.where(F.col("valor").isNotNull()).select(*PLACE, "ano", "valor")
    known = known.join(summed, [*PLACE, "ano"], "full_outer").select(*PLACE, "ano", F.coalesce("valor", "soma").alias("valor"))
    known = materialize(known)
    place = F.struct(*PLACE).alias("codigo")
    projected = project_growth(known.select(place, "ano", F.col("valor").alias("populacao")))
    projected = projected.where(F.col("populacao_2023").isNotNull()).select(
        "codigo.*", F.lit(TARGET_YEAR).alias("ano"), F.col("populacao_2023").alias("valor")
    )
    return known.unionByName(projected.join(known, [*PLACE, "ano"], "left_anti"))


def build_indicator_table(obs: DataFrame, catalog: DataFrame, territories: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per current illiteracy value: series, place and year."""
    # Current rows above the municipal level feed four branches below; they
    # are written once so the history is merged once.
    rows = materialize(
        current_with_catalog(obs, catalog, payload=("valor", "sigla", "data_carga"), nivel=list(LEVELS))
    )

    def pick(tema: str, segmento: str = "total"):
        hit = (F.col("tema") == tema) & (F.col("segmento") == segmento)
        return F.max(F.when(hit, F.col("valor")))

    context = rows.groupBy(*PLACE, "ano").agg(
        pick(ILLITERACY, "pretos_pardos").alias("valor_anl_negros_prados"),
        pick(ILLITERACY, "brancos").alias("valor_anl_brancos"),
        pick(ILLITERACY, "homens").alias("valor_anl_homem"),
        pick(ILLITERACY, "mulheres").alias("valor_anl_mulher"),
        pick("pobreza").alias("valor_pobreza"),
        pick("gini").alias("valor_indice_gini"),
        pick("despesa_educacao").alias("valor_despesa_educacao"),
    )
    base = rows.where(F.col("tema") == ILLITERACY).join(
        catalog.select("serie_id", "tipo_indicador"), "serie_id"
    )
    totals = rows.where(F.col("segmento") == "total")
    pop = population_by_level(totals.where(F.col("tema") == "populacao"), counts)
    gdp = totals.where(F.col("tema") == "pib").select(*PLACE, "ano", "valor")
    keyed = base.select(*PLACE, "ano", "serie_id").distinct()
    with_pop = asof_join(keyed, pop, PLACE, "ano", {"valor_populacional": "valor"}, "__ano_pop")
    with_gdp = asof_join(with_pop, gdp, PLACE, "ano", {"valor_pib": "valor"}, "__ano_pib")
    asof = with_gdp.drop("__ano_pop", "__ano_pib")

    names = territories.select(
        F.col("territorio_id").alias("__tid"), F.col("nivel").alias("__nivel"), "nome", "codigo_regiao"
    )
    regions = territories.where(F.col("nivel") == "regiao").select(
        F.col("territorio_id").cast("int").alias("codigo_regiao"), F.col("nome").alias("__regiao")
    )
    placed = (
        base.join(context, [*PLACE, "ano"], "left")
        .join(asof, [*PLACE, "ano", "serie_id"], "left")
        .join(names, (F.col("codigo") == F.col("__tid")) & (F.col("nivel") == F.col("__nivel")), "left")
        .join(regions, "codigo_regiao", "left")
    )
    return placed.select(
        F.col("ano").cast("int").alias("ano"),
        "sigla",
        F.when(F.col("nivel") == "regiao", F.col("nome")).when(F.col("nivel") == "estado", F.col("__regiao")).alias("regiao"),
        F.when(F.col("nivel") == "estado", F.col("nome")).alias("estado"),
        "valor",
        "valor_anl_negros_prados",
        "valor_anl_brancos",
        "valor_anl_homem",
        "valor_anl_mulher",
        "valor_pobreza",
        "valor_indice_gini",
        (F.col("valor_indice_gini") * F.col("valor_populacional")).alias("valor_absoluto_disparidade"),
        "valor_despesa_educacao",
        "tipo_indicador",
        "data_carga",
        period_to_date("ano").alias("data_referencia"),
        "valor_populacional",
        "valor_pib",
    )
