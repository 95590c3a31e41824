"""Connected components of a large set of links, found by star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.llm.texts import kept


def smallest_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Within one task: every linked node with the smallest node it reaches,
    those that are the smallest themselves left out."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for end in (i, j, label[i], label[j]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the
    smallest node reachable, and nodes that are it themselves are left out.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them, until only stars are left. That takes a number of
    rounds about the logarithm of the longest chain. No group is gathered in one
    place: a round is two grouped minimums and two joins."""
    links = kept(links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    mark = None
    while True:
        both = links.union(links.select("low", "high"))
        lowest = both.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least")).select("at", F.least("at", "least").alias("least"))
        large = both.join(lowest, F.col("high") == F.col("at")).filter("low > at").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        large = kept(large)
        lowest = large.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
        joined = large.join(lowest, F.col("high") == F.col("at"))
        small = joined.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
        links = kept(small.select("x.*").filter("high != low").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == mark:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        mark = now
