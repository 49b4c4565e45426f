"""Near-duplicate vectors by tile products on 8-bit values with error bounds.

Vectors of one label are cut into tiles, and each pair of tiles is multiplied
at once on unit vectors quantised to 8 bits. Every vector knows the length of
its rounding error, which bounds how far a quantised cosine can be off; only
pairs that the bound leaves open or above the threshold are computed again in
double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culprit.llm.components import connected_components, spanning_links
from culprit.llm.tables import stored

#: Vectors in a tile; a task compares two tiles.
TILE = 1024


def usable(vector: Column) -> Column:
    """True for a vector with a length and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values of unit vectors, the step of each vector, and the length of its rounding error."""
    steps = np.abs(units).max(axis=1) / 127
    values = np.rint(units / steps[:, None]).astype(np.int8)
    return values, steps, np.linalg.norm(units - values * steps[:, None], axis=1)


def likely_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose cosine may reach ``threshold``.

    With x = q + e, the product x.y differs from the quantised one by
    e_x.y + q_x.e_y, so by |e_x| + (1 + |e_x|) |e_y| at most.
    """
    (a, a_step, a_error), (b, b_step, b_error) = quantised(left), quantised(right)
    # whole numbers below 2^24 are exact in 32-bit floats, which the fast matrix product takes
    products = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1024):
        products += a[:, at:at + 1024].astype(np.float32) @ b[:, at:at + 1024].astype(np.float32).T
    products *= a_step[:, None]
    products *= b_step[None, :]
    products += a_error[:, None] + np.outer(1 + a_error, b_error) + 1e-9
    return np.nonzero(products >= threshold)


def _compare(threshold: float):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        tile, i, j = pair["tile"].to_numpy(), pair["i"].iloc[0], pair["j"].iloc[0]
        first, second = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
        vectors = np.array(pair["vector"].to_list(), np.float64)
        lengths = np.linalg.norm(vectors / np.abs(vectors).max(axis=1)[:, None], axis=1) * np.abs(vectors).max(axis=1)
        units = vectors / lengths[:, None]
        a, b = likely_pairs(units[first], units[second], threshold)
        a, b = first[a], second[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        linked = np.concatenate([
            np.einsum("ij,ij->i", units[a[at:at + 65536]], units[b[at:at + 65536]]) >= threshold
            for at in range(0, len(a), 65536)] or [np.empty(0, bool)])
        a, b = a[linked], b[linked]
        counts = np.bincount(a, minlength=len(pair)) + np.bincount(b, minlength=len(pair))
        nodes, seen = pair["node"].to_numpy(), np.flatnonzero(counts)
        spanning = spanning_links(nodes, a, b).assign(links=0)
        return pd.concat([spanning, pd.DataFrame({"a": nodes[seen], "b": nodes[seen], "links": counts[seen]})])
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, vector: str = "embedding",
                           vec_id: str = "vec_id", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns a row per input row: ``vec_id``, ``n_links`` (rows linked with it
    directly), ``component_id`` (the smallest vec_id that links lead to, its own
    included) and ``kept`` (true for that vector). Null labels, null or zero
    vectors and those holding null or non-finite components link with nothing,
    and neither do vectors of different dimensions. Rows that repeat a vec_id
    are compared as any others.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    # a row's own number tells rows apart that repeat an id; it is fixed once written
    rows = stored(rows.withColumn("node", F.monotonically_increasing_id()), "vectors")
    able = rows.where(F.col("label").isNotNull() & usable(F.col("vector"))).withColumn("dimension", F.size("vector"))
    sizes = able.groupBy("label", "dimension").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiles = (able.join(sizes, ["label", "dimension"])
             .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("i", F.least("tile", "other")).withColumn("j", F.greatest("tile", "other")))
    found = stored(
        tiles.select("label", "dimension", "i", "j", "tile", "node", "vector")
        .groupBy("label", "dimension", "i", "j").applyInPandas(_compare(threshold), "a long, b long, links long"),
        "vector_links")
    roots = connected_components(found.where("links = 0").select("a", "b"), "vector_components")
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    grouped = (rows.select("vec_id", "node").join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    smallest = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(smallest, "root").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
