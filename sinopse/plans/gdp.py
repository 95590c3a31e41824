"""The GDP-per-head series carried on with the delivered workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import name_key
from sinopse.operators.current import current_with_catalog, select_series
from sinopse.session import materialize
from sinopse.sources.sheets import sheet_headers, sheet_rows
from sinopse.sources.tables_io import read_replaced, replace_table

SHEET, HISTORY = "planilha", "historico"
STATE, MUNICIPALITY = "estado", "municipio"
GDP = "pib"


def _only_places(territories: DataFrame, municipalities: DataFrame) -> DataFrame:
    """nivel, uf, chave and the one place (lugar) that fits them, where there is just one.

    A NULL uf or chave sets no condition, so places are grouped by either, both and none."""
    states = territories.where(F.col("nivel") == STATE).select("nivel", F.col("territorio_id").alias("lugar"), F.col("sigla").alias("uf"), "nome")
    places = states.unionByName(municipalities.select(F.lit(MUNICIPALITY).alias("nivel"), F.col("municipio_id").alias("lugar"), F.col("sigla_uf").alias("uf"), "nome"))
    places = places.select("nivel", "lugar", _abbreviation("uf"), name_key("nome").alias("chave"))
    sets = [[F.col("nivel"), *map(F.col, columns)] for columns in (("uf", "chave"), ("uf",), ("chave",), ())]
    found = places.groupingSets(sets, "nivel", "uf", "chave").agg(F.min("lugar").alias("lugar"), F.max("lugar").alias("last"))
    return found.where(F.col("lugar") == F.col("last")).drop("last")


def _abbreviation(column: str) -> F.Column:
    return F.upper(F.trim(column)).alias("uf")


def extend_gdp_series(
    cells: DataFrame, obs: DataFrame, catalog: DataFrame, territories: DataFrame, municipalities: DataFrame, target_path: str, left_out_path: str
) -> DataFrame:
    """GDP per head of states and municipalities, from the history where it has a value and
    else from the workbooks.

    Workbooks with a codigo column hold municipalities, the others states. A row without a
    code belongs to the only place that fits its abbreviation and name, as far as it has
    them. Rows that fit no place, or several, go to ``left_out_path``. The extended series
    are written to ``target_path``."""
    with_code = sheet_headers(cells).where(F.col("nome") == "codigo").select("arquivo").distinct().withColumn("nivel", F.lit(MUNICIPALITY))
    rows = sheet_rows(cells).dropna(subset=["ano", "valor"]).join(with_code, "arquivo", "left")
    rows = rows.withColumns({"nivel": F.coalesce("nivel", F.lit(STATE)), "uf": _abbreviation("sigla"), "chave": name_key("estado")})
    places = _only_places(territories, municipalities)
    fits = (rows["nivel"] == places["nivel"]) & rows["uf"].eqNullSafe(places["uf"]) & rows["chave"].eqNullSafe(places["chave"])
    placed = materialize(rows.join(places, fits, "left").select("arquivo", "linha", "sigla", "estado", rows["nivel"], "ano", "valor", F.coalesce("codigo", "lugar").alias("codigo")))
    replace_table(placed.where("codigo IS NULL").drop("codigo"), left_out_path)

    series = select_series(catalog, tema=GDP, nivel=[STATE, MUNICIPALITY])
    history = current_with_catalog(obs, catalog, tema=GDP, nivel=[STATE, MUNICIPALITY]).select(
        "serie_id", "codigo", "ano", F.lit("").alias("arquivo"), F.lit(0).alias("linha"), "valor", F.lit(HISTORY).alias("origem")
    )
    sheets = placed.where("codigo IS NOT NULL").join(series.select("serie_id", "nivel"), "nivel").select(
        "serie_id", "codigo", "ano", "arquivo", "linha", "valor", F.lit(SHEET).alias("origem")
    )
    # A value of the history comes first, then the last workbook row, and a missing value at the end.
    order = F.when(F.col("valor").isNotNull(), F.struct(F.col("origem") == HISTORY, "arquivo", "linha"))
    best = F.max_by(F.struct("valor", "origem"), order)
    none = F.struct(F.lit(None).cast("double").alias("valor"), F.lit(HISTORY).alias("origem"))
    extended = history.unionByName(sheets).groupBy("serie_id", "codigo", "ano").agg(F.coalesce(best, none).alias("x"))
    replace_table(extended.select("serie_id", "codigo", "ano", "x.*"), target_path)
    return read_replaced(obs.sparkSession, target_path)
