"""Near-duplicate texts by bottom-k sketches and exact Jaccard similarity.

A text's set of word shingles (see :mod:`culprit.llm.shingles`) is sketched by
its 64 smallest hashes. Sketch values are looked up in inverted lists; texts of
a list are neighbours, and each list's neighbours are handed to its most
connected member, its hub, so that a family of copies forms one neighbourhood
and not one per value. Within a neighbourhood, tiles of texts are compared at
once: the sketch of a pair's union estimates their similarity, and texts that
may have a partner are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from culprit.llm.components import connected_components, spanning_links
from culprit.llm.shingles import set_id, shingle_set
from culprit.llm.tables import stored

SKETCH = 64
#: Of two full sketches, at least this many values are shared by texts of similarity 0.75: fewer
#: than 30 of 64 draws with chance 0.75 come about once in a million times.
SHARED = 30
#: Texts in a tile; a task compares two tiles.
TILE = 128


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (identity of the shingle set; null if empty), ``sketch``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
            # ids stay in Arrow, which keeps large ones exact beside nulls
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([set_id(s) if len(s) else None for s in sets], pa.binary()),
                "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))})

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sketch, "doc_id long, text_key long, n_shingles long, node binary, sketch array<long>")


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """``hub`` and ``node`` for texts that share a sketch value which is rare enough to tell.

    Two similar texts share at least SHARED of SKETCH values, so they still
    share one when each leaves out its SHARED - 1 most frequent ones. That
    drops the values of passages that many texts quote, but never a pair.
    """
    values = nodes.select("node", F.size("sketch").alias("_size"), F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = values.join(frequent, "value")
    by_rarity = Window.partitionBy("node").orderBy(F.desc("texts"), "value")
    # how many of the node's values are at least as frequent, and how many it shares at all
    ranked = (shared.withColumn("_rank", F.row_number().over(by_rarity))
              .withColumn("_shared", F.count("*").over(Window.partitionBy("node")))
              .where(F.col("_rank") >= F.ceil(F.col("_size") * F.lit(SHARED / SKETCH))))
    lists = stored(ranked.select("value", "node", "_shared"), "sketch_lists")
    hubs = lists.groupBy("value").agg(F.max(F.struct("_shared", "node"))["node"].alias("hub"), F.count("*").alias("n"))
    return lists.join(hubs.where("n > 1"), "value").select("hub", "node").distinct()


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Each member of a ``hub`` once for every pair of tiles (``i`` <= ``j``) that its own tile is in."""
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / TILE).cast("int").alias("_tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("_tiles")).cast("int")
    return (members.join(sizes, "hub").withColumn("tile", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumn("i", F.least("tile", "_other")).withColumn("j", F.greatest("tile", "_other"))
            .drop("_tiles", "_other"))


def _halves(pair: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two tiles; both are all rows where a tile meets itself."""
    tile, i, j = pair["tile"].to_numpy(), pair["i"].iloc[0], pair["j"].iloc[0]
    return np.flatnonzero(tile == i), np.flatnonzero(tile == j)


def common(left: list[np.ndarray], right: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    counts = np.zeros((len(left), len(right)), np.float32)
    x, y = (np.concatenate(s) if len(s) else np.empty(0, np.int64) for s in (left, right))
    rows, others = (np.repeat(np.arange(len(s)), [len(v) for v in s]) for s in (left, right))
    values = np.intersect1d(x, y)
    for part in (values[at:at + columns] for at in range(0, len(values), columns)):
        marks = []
        for v, r, n in ((x, rows, len(left)), (y, others, len(right))):
            at = np.minimum(np.searchsorted(part, v), len(part) - 1)
            hit = part[at] == v
            marks.append(np.zeros((n, len(part)), np.float32))
            marks[-1][r[hit], at[hit]] = 1
        counts += marks[0] @ marks[1].T
    return np.rint(counts).astype(np.int64)


def estimated(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Estimated similarity of every left and right text from the sketch of each pair's union.

    Both sketches know all values of the union up to the smaller of their
    ends, at least SKETCH of them; the share that both hold estimates the
    similarity, and is exact for sets that fit their sketch.
    """
    ends = [np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.uint64).max for s in side], np.uint64)
            for side in (left, right)]
    below = [np.searchsorted(s, np.minimum(e, ends[1]), "right") for s, e in zip(left, ends[0])]
    above = [np.searchsorted(s, np.minimum(e, ends[0]), "right") for s, e in zip(right, ends[1])]
    both = common(left, right)
    return both / np.maximum(1, np.array(below) + np.array(above).T - both)


def _arrays(column: pd.Series) -> list[np.ndarray]:
    return [np.asarray(v, np.int64).view(np.uint64) for v in column]


def _promising(pair: pd.DataFrame) -> pd.DataFrame:
    """The texts of two tiles that may be similar to another one there."""
    first, second = _halves(pair)
    sketches = _arrays(pair["sketch"])
    likely = estimated([sketches[i] for i in first], [sketches[i] for i in second]) >= SHARED / SKETCH
    likely &= first[:, None] != second[None, :]
    chosen = np.union1d(first[likely.any(axis=1)], second[likely.any(axis=0)])
    return pair.iloc[chosen][["hub", "i", "j", "tile", "node"]]


def _verified(percent: int):
    def links(pair: pd.DataFrame) -> pd.DataFrame:
        first, second = _halves(pair)
        sets = _arrays(pair["shingles"])
        sizes = np.array([len(s) for s in sets])
        both = common([sets[i] for i in first], [sets[i] for i in second])
        alike = 100 * both >= percent * (sizes[first][:, None] + sizes[second][None, :] - both)
        a, b = np.nonzero(alike & (first[:, None] != second[None, :]))
        return spanning_links(pair["node"].to_numpy(), first[a], second[b])
    return links


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the texts whose ``text_key`` is in ``wanted``, each text once."""
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"node": [set_id(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    return (docs.select(F.xxhash64("text").alias("text_key"), "text").join(wanted, "text_key", "left_semi")
            .dropDuplicates(["text_key"]).select("text")
            .mapInPandas(shingles, "node binary, shingles array<long>"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """Group documents that are linked by shingle sets of at least ``percent`` % Jaccard similarity (75 or more).

    Returns a row per document: ``doc_id``, ``text_key`` (hash of the text),
    ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to)
    and ``kept``, true for that document. Equal sets are always linked; texts
    without words (null, empty, blank) link with nothing. Links are confirmed
    on full sets; a pair at exactly 75 % is missed by the sketches with a
    chance of about one in a million, more similar ones with less.

    Rows that repeat a doc_id share its group if their texts do. A document
    without an id belongs to the smallest id of its group, and null if none has one.
    """
    if percent < 75:
        raise ValueError("the sketches are made for similarities of 75 % or more")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = stored(_sketches(docs), "sketches")
    # one node for all texts with the same set: copies are grouped before anything is compared
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("text_key", "sketch")).alias("first"), F.min("doc_id").alias("doc_id"))
             .select("node", "doc_id", "first.*"))
    nodes = stored(nodes, "shingle_sets")
    tiles = _tile_pairs(_neighbourhoods(nodes)).join(nodes.select("node", "sketch"), "node")
    promising = stored(tiles.groupBy("hub", "i", "j").applyInPandas(
        _promising, "hub binary, i int, j int, tile int, node binary"), "promising_texts")
    wanted = stored(nodes.join(promising.select("node").distinct(), "node", "left_semi").select("text_key"), "promising_keys")
    links = (promising.join(stored(_full_sets(docs, wanted), "full_sets"), "node")
             .groupBy("hub", "i", "j").applyInPandas(_verified(percent), "a binary, b binary"))
    roots = connected_components(links, "text_components")
    grouped = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.drop("sketch").join(groups, "node", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents, in their own columns, without all but one of each group of near duplicates.

    Of rows equal in id and text, one stays. Texts without words all stay.
    """
    kept = near_duplicates(docs, text, doc_id).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_shingles").distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).cast("long").alias("_doc"), F.xxhash64(text).alias("_text"))
    return (rows.join(kept, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")))
            .dropDuplicates(["_doc", "_text"]).select("_row.*"))
