"""Reconciliation of the GDP workbooks with the loaded GDP series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.operators.current import current_with_catalog
from sinopse.sources.sheets import sheet_rows


def gdp_sheet_reconciliation(cells: DataFrame, obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each workbook row with a code and year beside the current value of
    the municipal GDP series for the same code and year."""
    rows = sheet_rows(cells).where(F.col("codigo").isNotNull() & F.col("ano").isNotNull())
    series = current_with_catalog(obs, catalog, tema="pib", nivel="municipio").groupBy("codigo", "ano").agg(
        F.max("valor").alias("valor_serie"), F.lit(True).alias("na_serie")
    )
    joined = rows.join(series, ["codigo", "ano"], "left")
    return joined.select(
        "arquivo",
        "linha",
        "codigo",
        "ano",
        F.col("valor").alias("valor_planilha"),
        "valor_serie",
        F.coalesce("na_serie", F.lit(False)).alias("na_serie"),
        (F.col("valor") - F.col("valor_serie")).alias("diferenca"),
    )
