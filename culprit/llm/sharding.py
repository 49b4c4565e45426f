"""Sharding by Karmarkar-Karp differencing: groups of rows that must stay
together are dealt to shards of near equal bytes.

A partial partition is a list of shard sums. Two are combined by adding the
largest sums of one to the smallest of the other, always taking the two with
the largest spread, until one is left. Groups are combined in blocks, one task
each; each block leaves one partial partition, and those are combined the same
way, level by level. So no task and no driver ever holds all groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.llm.tables import known_text, running_totals, stored

#: Partial partitions that one task combines.
BLOCK = 8192


def difference(partials: Sequence[Sequence[int]]) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions of equal length into one.

    Returns the sums of the result, and for each input where its sums went:
    the i-th sum of input p is part of sum ``places[p][i]`` of the result.
    """
    count, width = len(partials), len(partials[0])
    sums = [list(p) for p in partials]
    merged: list[tuple[int, list[int], int, list[int]]] = []
    heap = [(min(s) - max(s), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        falling = sorted(range(width), key=sums[a].__getitem__, reverse=True)
        rising = sorted(range(width), key=sums[b].__getitem__)
        both = [sums[a][i] + sums[b][j] for i, j in zip(falling, rising)]
        sums[a] = sums[b] = []
        merged.append((a, falling, b, rising))
        sums.append(both)
        heapq.heappush(heap, (min(both) - max(both), len(sums) - 1))
    places: list[list[int]] = [[] for _ in sums]
    places[-1] = list(range(width))
    for node in range(len(merged) - 1, -1, -1):
        a, falling, b, rising = merged[node]
        for part, order in ((a, falling), (b, rising)):
            own = places[part] = [0] * width
            for place, i in zip(places[count + node], order):
                own[i] = place
        places[count + node] = []
    return sums[-1], places[:count]


def _combine_block(width: int):
    def combine(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item")
        partials = [list(map(int, s)) + [0] * (width - len(s)) for s in block["sums"]]
        total, places = difference(partials)
        n = len(block)
        return pd.DataFrame({
            "block": [int(block["block"].iloc[0])] * (n + 1), "item": pd.array([*block["item"], None], "Int64"),
            "places": [*places, None], "sums": [*[None] * n, total]})
    return combine


def balance(groups: DataFrame, shards: int, block: int = BLOCK) -> DataFrame:
    """Deal indivisible groups to shards of near equal size.

    ``groups`` has a unique long ``item`` and a long ``size``; the result has
    ``item`` and ``shard``. An empty table gives no rows.
    """
    left = groups.select("item", F.array("size").alias("sums"))
    count, levels = groups.count(), []
    while count:
        blocks = -(-count // block)
        combined = stored(
            left.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
            .groupBy("block").applyInPandas(
                _combine_block(shards), "block long, item long, places array<int>, sums array<long>"),
            "shard_blocks")
        levels.append(combined.where("item is not null").select("item", "block", "places"))
        left = combined.where("item is null").select(F.col("block").alias("item"), "sums")
        count = left.count() if blocks > 1 else 0
    if not levels:
        return groups.select("item", F.lit(0).alias("shard"))
    # from the last block downwards: where a sum of each block ends up
    placed = levels.pop()
    while levels:
        above = placed.select(F.col("item").alias("block"), F.col("places").alias("_above"))
        placed = levels.pop().join(above, "block").select(
            "item", "block", F.transform("places", lambda p: F.get("_above", p)).alias("places"))
    return placed.select("item", F.get("places", F.lit(0)).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 16, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Deal whole documents to shards of near equal bytes, equal texts together.

    A document's size is its UTF-8 bytes plus one for its separator; a null
    text counts as empty. Returns ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0.
    Every row gets a slot, repeated ids included. A group of copies larger than
    an even share makes its shard larger, since it can't be divided.
    """
    whole = known_text(text)
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
                              F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("item")),
                  "shard_sizes")
    groups = stored(rows.groupBy("item").agg(F.sum("size").alias("size")), "shard_groups")
    dealt = (rows.join(balance(groups, shards), "item").drop("item")
             .withColumn("_key", F.xxhash64("doc_id", "text_crc32")).withColumn("_one", F.lit(1)))
    return running_totals(dealt, "shard", "_key", "_one").select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").cast("long").alias("slot"))
