"""Forecasts for many series at once by simple exponential smoothing.

Each series' points are gathered into one sorted array per series (its
length is bounded by the number of periods, not by the data size) and the
smoothing runs as a Spark higher-order ``aggregate`` over that array, so
the whole computation stays in the JVM. One pass carries the state of every
smoothing constant of a grid; the one with the smallest sum of squared
one-step errors is chosen per series.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate smoothing constants.
ALPHA_GRID = tuple(round(0.1 * i, 1) for i in range(1, 10))
BAND = 0.95


def _start(value: Column) -> Column:
    """State after one value: a level and a sum of squared errors for each constant."""
    return F.struct(*(x for i in range(len(ALPHA_GRID)) for x in (value.alias(f"l{i}"), F.lit(0.0).alias(f"e{i}"))))


def _next(state: Column, value: Column) -> Column:
    fields = []
    for i, alpha in enumerate(ALPHA_GRID):
        error = value - state[f"l{i}"]
        fields += [(state[f"l{i}"] + F.lit(alpha) * error).alias(f"l{i}"), (state[f"e{i}"] + error * error).alias(f"e{i}")]
    return F.struct(*fields)


def _best(state: Column) -> Column:
    """(sse, alpha, level) of the constant with the smallest errors."""
    return F.array_min(F.array(*(
        F.struct(state[f"e{i}"].alias("sse"), F.lit(alpha).alias("alpha"), state[f"l{i}"].alias("level")) for i, alpha in enumerate(ALPHA_GRID)
    )))


def _all_but_first(items: Column) -> Column:
    return F.slice(items, F.lit(2), F.size(items) - 1)


def _half_width(model: Column, errors: Column, steps: Column, level: float) -> Column:
    """Half the width of the prediction band so many steps ahead."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    return F.lit(z) * F.sqrt(model["sse"] / errors) * F.sqrt(1 + (steps - 1) * model["alpha"] * model["alpha"])


def _series(points: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """One row per series with its known points (p, v) in order."""
    point = F.struct(F.col(period).alias("p"), F.col(value).alias("v"))
    return points.dropna(subset=[period, value]).groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("points"))


def every_period(points: Column) -> Column:
    """Values for each period from the first point to the last, on a straight line between points."""
    lines = F.zip_with(
        F.slice(points, F.lit(1), F.size(points) - 1),
        _all_but_first(points),
        lambda a, b: F.transform(F.sequence(a["p"], b["p"] - 1), lambda at: a["v"] + (b["v"] - a["v"]) / (b["p"] - a["p"]) * (at - a["p"])),
    )
    return F.concat(F.flatten(lines), F.array(F.element_at(points, -1)["v"]))


def ses_forecast(
    points: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    horizon: int = 3,
    ignore_last: int = 1,
    level: float = BAND,
) -> DataFrame:
    """Forecast every series up to ``horizon`` periods after its last known one,
    with a two-sided ``level`` prediction band.

    The last ``ignore_last`` known points play no part, and are forecast as well.
    Missing periods between the others are filled on a straight line. Series need
    two fitted periods. ``horizonte`` counts periods from the last fitted one."""
    series = _series(points, keys, period, value).withColumn("known", F.slice("points", F.lit(1), F.greatest(F.size("points") - ignore_last, F.lit(0))))
    fitted = series.where(F.size("known") >= 2).select(*keys, "points", F.element_at("known", -1)["p"].alias("last"), every_period(F.col("known")).alias("values"))
    model = fitted.select(
        *keys,
        "last",
        (F.element_at("points", -1)["p"] + horizon - F.col("last")).alias("steps"),
        (F.size("values") - 1).alias("errors"),
        F.aggregate(_all_but_first(F.col("values")), _start(F.element_at("values", 1)), _next, _best).alias("model"),
    )
    steps = model.withColumn("horizonte", F.explode(F.sequence(F.lit(1), F.col("steps"))))
    half = _half_width(F.col("model"), F.col("errors"), F.col("horizonte"), level)
    return steps.select(
        *keys,
        (F.col("last") + F.col("horizonte")).cast("int").alias(period),
        "horizonte",
        F.col("model.level").alias("previsao"),
        (F.col("model.level") - half).alias("inferior"),
        (F.col("model.level") + half).alias("superior"),
        F.col("model.alpha").alias("alfa"),
    )


def backtest(points: DataFrame, keys: Sequence[str], period: str, value: str, horizon: int = 3, level: float = BAND) -> DataFrame:
    """What ``ses_forecast`` would have said before each known period, beside what came.

    One row per series, known period but the first (the one left out as the last) and
    known period from it to ``horizon`` later: passo (periods in between), valor,
    previsao, inferior, superior and ultimo, the last value that the forecast used.

    The smoothing states after every period come from one pass over the series, since
    a forecast made earlier differs only in where it stops."""
    series = _series(points, keys, period, value).where(F.size("points") >= 2)
    values = every_period(F.col("points"))
    states = F.aggregate(_all_but_first(values), F.array(_start(F.element_at(values, 1))), lambda all_, x: F.concat(all_, F.array(_next(F.element_at(all_, -1), x))))
    series = series.select(*keys, "points", F.transform(states, _best).alias("models"))

    def comparisons(k: Column) -> Column:
        """Of the k-th point (from 1) as the last one fitted, with the next ones."""
        used, left_out = F.element_at("points", k), F.element_at("points", k + 1)
        errors = used["p"] - F.element_at("points", 1)["p"]
        came = F.filter(F.slice("points", k + 1, F.lit(horizon + 1)), lambda x: (x["p"] <= left_out["p"] + horizon) & (errors > 0))
        return F.transform(came, lambda x: F.struct(
            (x["p"] - left_out["p"]).alias("passo"), x["v"].alias("valor"), used["v"].alias("ultimo"), errors.alias("errors"),
            (x["p"] - used["p"]).alias("steps"), F.element_at("models", errors + 1).alias("model")))

    every = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.size("points") - 1), comparisons)))
    found = series.select(*keys, every.alias("x")).select(*keys, "x.*")
    half = _half_width(F.col("model"), F.col("errors"), F.col("steps"), level)
    forecast = F.col("model.level")
    return found.select(*keys, "passo", "valor", forecast.alias("previsao"), (forecast - half).alias("inferior"), (forecast + half).alias("superior"), "ultimo")
