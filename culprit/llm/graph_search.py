"""Nearest neighbours by largest inner product, with a pruned graph per shard.

Each shard of vectors is a directed graph. New vectors are joined to what a
greedy search from the entry point proposes; of these, an edge is kept only if
no kept neighbour is much nearer to the proposed one, which leaves edges in
all directions. A beam search walks every shard's graph for each query, and
the best of all shards are the answer.

Distances are Euclidean in one dimension more, which turns the largest inner
product into the smallest distance whatever the vectors' lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from culprit.llm.near_vectors import usable
from culprit.llm.tables import stored

DEGREE = 24
BEAM = 48
RELAXED = 1.2
#: Queries that one task puts to a shard.
QUERIES = 4096


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: int, beam: int = BEAM,
                width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a walk finds for each query: positions (-1: none) and squared distances.

    All queries walk together; each step looks at the neighbours of the
    ``width`` nearest points that a query has not left from yet.
    """
    n, norms = len(queries), np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)
    found = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    left = np.ones((n, beam), bool)
    met = np.full((n, len(points)), -1, np.int16)
    found[:, 0], left[:, 0], met[:, entry] = entry, False, 0
    far[:, 0] = norms[entry] + own - 2 * (queries @ points[entry])
    active = np.arange(n)
    while len(active):
        steps = np.argsort(left[active], axis=1, kind="stable")[:, :width]
        rows = np.arange(len(active))[:, None]
        start = np.where(left[active[:, None], steps], -1, found[active[:, None], steps])
        left[active[:, None], steps] = True
        near = np.where(start[:, :, None] >= 0, edges[start], -1).reshape(len(active), -1)
        at, column = np.nonzero(near >= 0)
        point, query = near[at, column], active[at]
        fresh = met[query, point] < 0
        at, column, point, query = at[fresh], column[fresh], point[fresh], query[fresh]
        met[query, point] = column  # of a point met twice in this step, one place wins
        once = met[query, point] == column
        at, column, point, query = at[once], column[once], point[once], query[once]
        distance = np.full(near.shape, np.inf, np.float32)
        distance[at, column] = norms[point] + own[query] - 2 * np.einsum("ij,ij->i", points[point], queries[query])
        all_far = np.concatenate([far[active], distance], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_far, best, 1), axis=1, kind="stable"), 1)
        far[active] = all_far[rows, best]
        found[active] = np.where(np.isinf(far[active]), -1, np.concatenate([found[active], near], axis=1)[rows, best])
        left[active] = np.concatenate([left[active], np.zeros(near.shape, bool)], axis=1)[rows, best] | (found[active] < 0)
        active = active[~left[active].all(axis=1)]
    return found, far


def prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int = DEGREE,
          relaxed: float = RELAXED) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each node among its proposed ones (-1: none).

    The nearest proposed point is kept; it rules out those to which it is
    nearer, by the factor ``relaxed``, than the node is; and so on.
    """
    proposed = np.sort(np.where(proposed == nodes[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    there = points[proposed]
    distance = np.where(proposed >= 0, ((there - points[nodes][:, None]) ** 2).sum(axis=2), np.inf)
    order = np.argsort(distance, axis=1, kind="stable")
    rows = np.arange(len(nodes))
    proposed, distance, there = (np.take_along_axis(proposed, order, 1), np.take_along_axis(distance, order, 1),
                                 there[rows[:, None], order])
    norms = (there ** 2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    open_, kept = np.isfinite(distance), np.full((len(nodes), degree), -1, np.int64)
    for place in range(degree):
        some = open_.any(axis=1)
        if not some.any():
            break
        nearest = open_.argmax(axis=1)
        kept[some, place] = proposed[rows, nearest][some]
        open_ &= relaxed ** 2 * between[rows, nearest] > distance
        open_[rows, nearest] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges (a row of neighbours per point, -1: none) and the entry point.

    Starts from random edges and goes over all points twice, in batches.
    """
    n, random = len(points), np.random.default_rng(seed)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = np.full((n, degree), -1, np.int64)
    if n > 1:
        edges[:, :degree // 2] = random.integers(0, n, (n, degree // 2))
    for relaxed in (1.0, RELAXED):
        for nodes in np.array_split(random.permutation(n), -(-n // 512)):
            found, _ = beam_search(points, edges, points[nodes], entry, beam)
            edges[nodes] = prune(points, nodes, np.concatenate([found, edges[nodes]], axis=1), degree, relaxed)
            # the way back, for every new edge
            source, target = np.repeat(nodes, degree), edges[nodes].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(ends), count.max(initial=0)), -1, np.int64)
            back[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            for part in np.array_split(np.arange(len(ends)), -(-len(ends) * (degree + back.shape[1]) ** 2 // 2 ** 23) or 1):
                edges[ends[part]] = prune(points, ends[part], np.concatenate([edges[ends[part]], back[part]], axis=1),
                                          degree, relaxed)
    return edges, entry


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(shard["vector"].to_list(), np.float64)
    lengths = (vectors ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(0, lengths.max() - lengths))]).astype(np.float32)
    edges, entry = build_graph(points)
    return shard.assign(place=np.arange(len(shard)), entry=entry, rest=points[:, -1].astype(float), edges=list(edges))


def build_index(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Index every usable vector: ``shard``, ``vector``, ``vec_ids`` (its rows, in order), ``place`` and ``edges``.

    Null or zero vectors and those holding null or non-finite components are
    left out. Equal vectors of a shard are one point. The number of shards
    grows with the square root of the number of vectors, so that neither a
    shard nor the number of walks per query grows in step with the table.
    """
    able = stored(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
                  .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))), "vectors_to_index")
    shards = max(1, int(able.count() ** 0.5 / 8))
    points = (able.withColumn("dimension", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
              .groupBy("dimension", "shard", "vector").agg(F.array_sort(F.collect_set("vec_id")).alias("vec_ids")))
    return stored(points.groupBy("dimension", "shard").applyInPandas(
        _index_shard, "dimension int, shard long, vector array<double>, vec_ids array<long>, "
                      "place long, entry long, rest double, edges array<long>"), "vector_index")


def _walk(k: int, beam: int):
    def walk(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("place")
        vectors = np.array(shard["vector"].to_list(), np.float64)
        points = np.column_stack([vectors, shard["rest"]]).astype(np.float32)
        edges = np.array(shard["edges"].to_list(), np.int64)
        asked, ids = np.array(queries["vector"].to_list(), np.float64), queries["query_id"].to_numpy()
        most = min(k + 1, max(map(len, shard["vec_ids"])))
        rows_of = np.full((len(shard), most), -1, np.int64)
        for i, v in enumerate(shard["vec_ids"]):
            rows_of[i, :min(most, len(v))] = v[:most]
        out = []
        for part in np.array_split(np.arange(len(asked)), -(-len(asked) * len(shard) // 2 ** 25) or 1):
            aimed = np.column_stack([asked[part], np.zeros(len(part))]).astype(np.float32)
            found, _ = beam_search(points, edges, aimed, int(shard["entry"].iloc[0]), beam)
            at, place = np.nonzero(found >= 0)
            point = found[at, place]
            score = np.einsum("ij,ij->i", asked[part][at], vectors[point])
            rows = rows_of[point]
            hit, copy = np.nonzero((rows >= 0) & (rows != ids[part][at][:, None]))
            near = pd.DataFrame({"query": at[hit], "query_id": ids[part][at[hit]], "vec_id": rows[hit, copy], "score": score[hit]})
            near = near.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
            out.append(near[near.groupby("query").cumcount() < k].drop(columns="query"))
        return pd.concat(out)
    return walk


def search(index: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding", query_id: str = "vec_id",
           beam: int = 64) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the inner product in double precision; ties go to the smaller
    vec_id. A row whose vec_id is the query's own is no answer. Unusable
    queries have none. A repeated query id is asked once, with its smallest vector.
    """
    asked = (queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("vector"))
             .where(F.col("query_id").isNotNull() & usable(F.col("vector")))
             .groupBy("query_id").agg(F.min("vector").alias("vector")).withColumn("dimension", F.size("vector")))
    asked = stored(asked, "vector_queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    shards = index.select(F.col("dimension").alias("size"), F.col("shard").alias("to_shard")).distinct()
    # every block of queries meets every shard: a fixed set of queries against all rows
    asked = (asked.withColumn("of_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .join(shards, F.col("dimension") == F.col("size")))
    blocked = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (blocked.groupBy("dimension", "shard", "block").cogroup(asked.groupBy("size", "to_shard", "of_block"))
             .applyInPandas(_walk(k, max(beam, k + 1)), "query_id long, vec_id long, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
