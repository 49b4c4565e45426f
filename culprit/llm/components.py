"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.llm.tables import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, of one
    orderable type); ``root`` is the smallest node that links lead to.

    Each step hangs every node's neighbours on the smallest of them, first the
    larger ones, then the smaller; a component ends as a star around its
    smallest node after about log(size) steps. Each step's links are written
    out. Nothing is gathered per node, so a node may have any number of links.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    def ordered(edges: DataFrame) -> DataFrame:
        return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, seen = stored(ordered(links), name), None
    while True:
        count, mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (count, mark) == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = count, mark
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = smallest(both).select("a", F.least("a", "m").alias("m"))
        larger = ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = smallest(larger)
        edges = stored(ordered(larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                               .union(least)), name)


def spanning_links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links ``a`` and ``b`` that connect the same nodes as the given ones, one per node at most.

    ``a`` and ``b`` are positions in ``nodes``, one pair for each link found.
    """
    labels = np.arange(len(nodes))
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]
        if (labels == before).all():
            break
    linked = np.flatnonzero(labels != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})
