"""The nearest points of every point, found without comparing all pairs."""

from __future__ import annotations

from math import ceil, inf, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sinopse.session import materialize

#: Parts that a region is cut into along one coordinate.
PARTS = 8


def _closest(asking: pd.DataFrame, resident: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to ``k`` residents for each asking point: by distance, then by smaller id."""
    resident = resident.sort_values("id")
    ids, places = resident["id"].to_numpy(), np.stack(resident["place"].to_numpy())
    found = []
    for start in range(0, len(asking), 1000):  # a block's distances stay small
        block = asking.iloc[start : start + 1000]
        own, at = block["id"].to_numpy(), np.stack(block["place"].to_numpy())
        distance = np.sqrt(sum((at[:, [i]] - places[:, i]) ** 2 for i in range(at.shape[1])))
        distance[own[:, None] == ids] = inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :k]
        nearest = np.take_along_axis(distance, order, axis=1)
        found.append(pd.DataFrame({"id": np.repeat(own, order.shape[1]), "other": ids[order].ravel(), "distance": nearest.ravel()}))
    found = pd.concat(found)
    return found[found["distance"] < inf]


def nearest_points(points: DataFrame, k: int, region_size: int = 1000) -> DataFrame:
    """The ``k`` nearest others of every point: id, other, distance.

    ``points`` has id (a long, different in every row) and place (an array of finite
    doubles, equally long in all). Ties go to the smaller id; with fewer than ``k``
    others, all are returned.

    Space is cut at quantiles, one coordinate after another, into regions of about
    ``region_size`` points. The k-th distance inside its own region tells how far a
    point has to look, and it then visits only the regions that reach into that range.
    Points at one place share a region."""
    points = materialize(points.select("id", "place"))
    size, coordinates = (points.agg(F.count("*"), F.max(F.size("place"))).first())
    depth = max(0, ceil(log(size / region_size, PARTS))) if size else 0
    steps = [i / PARTS for i in range(1, PARTS)]

    def part(cuts: str, value: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut < value))

    placed, levels = points.withColumn("region", F.lit(0).cast("long")), []
    for level in range(depth):
        value = F.col("place")[level % coordinates]
        levels.append(materialize(placed.groupBy("region").agg(F.percentile_approx(value, steps).alias("cuts"))))
        placed = placed.join(levels[-1], "region").select("id", "place", (F.col("region") * PARTS + part("cuts", value)).alias("region"))
    placed = materialize(placed)

    def reach(residents: pd.DataFrame) -> pd.DataFrame:
        found = _closest(residents, residents, k).groupby("id")["distance"].agg(["size", "max"])
        far = found["max"].where(found["size"] == k, inf).reindex(residents["id"], fill_value=inf)
        return pd.DataFrame({"id": residents["id"], "place": residents["place"], "reach": far.to_numpy() * (1 + 1e-9)})

    visits = placed.groupBy("region").applyInPandas(reach, "id long, place array<double>, reach double").withColumn("region", F.lit(0).cast("long"))
    for level, cuts in enumerate(levels):
        value = F.col("place")[level % coordinates]
        parts = F.sequence(part("cuts", value - F.col("reach")), part("cuts", value + F.col("reach")))
        visits = visits.join(cuts, "region").select("id", "place", "reach", "region", F.explode(parts).alias("part"))
        visits = visits.withColumn("region", F.col("region") * PARTS + F.col("part")).drop("part")

    def visit(asking: pd.DataFrame, residents: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or residents.empty:
            return pd.DataFrame({"id": [], "other": [], "distance": []})
        return _closest(asking, residents, k)

    found = visits.groupBy("region").cogroup(placed.groupBy("region")).applyInPandas(visit, "id long, other long, distance double")
    order = Window.partitionBy("id").orderBy("distance", "other")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).drop("position")
