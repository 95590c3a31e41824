"""Forecasts of every series and place, and how far they can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.operators.current import current_observations
from sinopse.operators.forecast import backtest, ses_forecast

_SERIES = ("serie_id", "codigo")
#: Loaded rows of one series and place that one task merges with little memory.
LONG_HISTORY = 200_000


def forecast_series(obs: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast every (series, place) up to ``horizon`` years after its last known
    year, with 95% bands. The last year's value is often provisional, so it is left out
    and forecast as well."""
    return ses_forecast(current_observations(obs, payload=("valor",)), _SERIES, "ano", "valor", horizon)


def _values_by_series(obs: DataFrame) -> DataFrame:
    """Current values, partitioned by series and place where the history allows it.

    Merging and gathering a series then share one shuffle. It moves all revisions, so if
    some series and place has very many, they are merged before they are moved instead,
    which takes a shuffle by year first but leaves no task with all of them."""
    longest = obs.groupBy(*_SERIES).count().agg(F.max("count")).first()[0] or 0
    return current_observations(obs, cluster_by=_SERIES if longest <= LONG_HISTORY else None, payload=("valor",))


def backtest_forecasts(obs: DataFrame) -> DataFrame:
    """Per series and years ahead (passo, 0 for the year left out): how far the forecasts
    of all its places and past years were from what came.

    erro_sem_mudanca is the error of simply repeating the last value used, so forecasts
    are worth having where erro_medio is below it. cobertura is the share of values
    that lay within the band, which should be near 95%."""
    found = backtest(_values_by_series(obs), _SERIES, "ano", "valor")
    return found.groupBy("serie_id", "passo").agg(
        F.count("*").alias("comparacoes"),
        F.avg(F.abs(F.col("valor") - F.col("previsao"))).alias("erro_medio"),
        F.avg(F.abs(F.col("valor") - F.col("ultimo"))).alias("erro_sem_mudanca"),
        F.avg(F.col("valor").between(F.col("inferior"), F.col("superior")).cast("double")).alias("cobertura"),
    )
