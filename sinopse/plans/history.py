"""Periods of validity: every value with the time from which and up to which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sinopse.operators.current import KEY, year_from_text


def value_history(obs: DataFrame) -> DataFrame:
    """One row per change of a series' value at a place and year.

    Loads that repeat the value before them open no new period, and of loads at the
    same time the greatest record id counts. The rows with valido_de <= t and
    valido_ate NULL or > t are the current values as they stood at time t."""
    rows = obs.withColumn("ano", year_from_text("ano")).repartition(*KEY)
    loads = rows.groupBy(*KEY, "carregado_em").agg(F.max(F.struct("obs_id", "valor"))["valor"].alias("valor"))
    by_load = Window.partitionBy(*KEY).orderBy("carregado_em")
    before = F.lag(F.struct("valor")).over(by_load)  # NULL only for the first load
    changed = loads.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.valor").eqNullSafe(F.col("valor"))
    )
    return changed.select(
        *KEY, "valor", F.col("carregado_em").alias("valido_de"), F.lead("carregado_em").over(by_load).alias("valido_ate")
    )


VALUE_HISTORY_SQL = """WITH loads AS (
    SELECT serie_id, codigo, TRY_CAST(TRIM(ano, ' ') AS INTEGER) AS ano, carregado_em, obs_id, valor,
           row_number() OVER (PARTITION BY serie_id, codigo, TRY_CAST(TRIM(ano, ' ') AS INTEGER), carregado_em
                              ORDER BY obs_id DESC) AS rn
    FROM observations),
steps AS (SELECT *, row_number() OVER w AS n, lag(valor) OVER w AS before FROM loads WHERE rn = 1
          WINDOW w AS (PARTITION BY serie_id, codigo, ano ORDER BY carregado_em))
SELECT serie_id, codigo, ano, valor, carregado_em AS valido_de,
       lead(carregado_em) OVER (PARTITION BY serie_id, codigo, ano ORDER BY carregado_em) AS valido_ate
FROM steps WHERE n = 1 OR before IS DISTINCT FROM valor"""
