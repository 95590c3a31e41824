"""Place views: the municipal hierarchy and the collated list of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.operators.ordering import collation_key, dense_position


def attach_place_hierarchy(municipalities: DataFrame, territories: DataFrame) -> DataFrame:
    """Each municipality with its state and region, matched on codes only
    (abbreviations repeat across levels)."""
    states = territories.where(F.col("nivel") == "estado").select(
        F.col("territorio_id").alias("__uf"),
        F.col("nome").alias("estado"),
        F.col("sigla").alias("sigla_estado"),
        "codigo_regiao",
    )
    regions = territories.select(
        F.col("territorio_id").alias("__rg"), F.rtrim("nome").alias("regiao")
    )
    with_state = municipalities.join(states, F.col("codigo_uf") == F.col("__uf"), "left")
    with_region = with_state.join(regions, F.col("codigo_regiao") == F.col("__rg"), "left")
    return with_region.select(
        "municipio_id", "nome", "sigla_uf", "codigo_uf", "estado", "sigla_estado",
        F.col("codigo_regiao").cast("int"), "regiao",
    )


def collate_place_names(municipalities: DataFrame) -> DataFrame:
    """Municipalities numbered in Unicode collation order of their names
    (ICU root order, tertiary strength), ties by municipio_id."""
    ranked = dense_position(
        municipalities.select("municipio_id", "nome"), [collation_key("nome"), F.col("municipio_id")]
    )
    return ranked.select("municipio_id", "nome", "posicao")


ATTACH_PLACE_HIERARCHY_SQL = """SELECT m.municipio_id, m.nome, m.sigla_uf, m.codigo_uf, st.nome AS estado,
    st.sigla AS sigla_estado, st.codigo_regiao, rtrim(rg.nome, ' ') AS regiao
FROM municipalities m
LEFT JOIN territories st ON st.territorio_id = m.codigo_uf AND st.nivel = 'estado'
LEFT JOIN territories rg ON rg.territorio_id = st.codigo_regiao"""
