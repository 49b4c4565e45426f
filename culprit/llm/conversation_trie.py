"""A prefix trie of conversations: which beginnings they share, and what that saves.

A node is a distinct sequence of first turns. Comparing conversations turn by
turn would move every turn through a shuffle once per depth. Instead turns are
hashed in blocks of fixed length, and conversations are grouped by the digests
of their successive blocks. A block that follows its predecessor alone needs no
more: all its conversations share each of its turns. Only where different
blocks follow the same predecessor are their turns compared, and only those of
one copy of each.

A prefix is known by 128 bits: the digests of its blocks, each hashed with its
place, combined by exclusive or. A prefix that ends inside a block takes the
digest of the turns it has there, so that it is the same for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culprit.llm.tables import stored
from culprit.operators.splits import with_position

#: Turns in a block.
BLOCK = 4
#: Blocks of a conversation that are summed up in one task.
SPAN = 4096
#: Keys that are joined apart, at most: those with more rows than an even share would be.
CROWDED = 10_000
#: Ids that are joined into one text before the digest of a node's ends takes them.
JOINED = 100_000

_ID = ["a", "b"]


def _join_values(rows: DataFrame, values: DataFrame, on: Sequence[str], rows_of: str) -> DataFrame:
    """Add to each row the one value of its key, null if there is none. Any share of the rows may have the same key.

    ``values`` says in ``rows_of`` how many rows a key has. The few with more than
    one row in CROWDED are sent to all tasks, so that none gets all rows of such a key.
    """
    most = max(CROWDED, rows.count() // CROWDED)
    few = F.broadcast(values.where(F.col(rows_of) > most).drop(rows_of))
    others = rows.join(few, on, "left_anti").join(values.where(F.col(rows_of) <= most).drop(rows_of), on, "left")
    return rows.join(few, on).unionByName(others)


def numbered_turns(turns: DataFrame, conv_id: str = "conv_id", order: Sequence[str] = ("turn",), role: str = "role",
                   text: str = "text") -> DataFrame:
    """``conv_id``, ``place`` (from 0, nulls of ``order`` first), ``role`` and ``text``, null ones as empty.

    Equal places are ordered by role and text. Turns without a conversation are
    left out. A conversation may have any number of turns: rows are sorted over
    all tasks, and a turn's place is how far it is from its conversation's first.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), *(F.col(c).alias(f"_order{i}") for i, c in enumerate(order)),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = with_position(rows, ["conv_id", *(f"_order{i}" for i in range(len(order))), "role", "text"], "_at")
    first = rows.groupBy("conv_id").agg(F.min("_at").alias("_first"), F.count("*").alias("_turns"))
    return _join_values(rows, first, ["conv_id"], "_turns").select("conv_id", (F.col("_at") - F.col("_first")).alias("place"), "role", "text")


def _hashed(seed: int, turns: Column, part: str) -> Column:
    return F.xxhash64(F.lit(seed), "k", F.transform(turns, lambda t: t[part]))


def _blocks(turns: DataFrame) -> DataFrame:
    """A row per block of each conversation: its number ``k``, its ``turns`` as digests and lengths, the prefixes that
    it follows (``above_a``, ``above_b``) and ends (``a``, ``b``), and the characters ``before`` it."""
    digests = turns.select("conv_id", F.floor(F.col("place") / BLOCK).alias("k"), F.struct(
        "place", F.xxhash64(F.lit(0), "role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
        F.length("text").cast("long").alias("chars")).alias("turn"))
    blocks = stored(digests.groupBy("conv_id", "k").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
                    .withColumn("chars", F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["chars"]))
                    .withColumn("own_a", _hashed(0, F.col("turns"), "a")).withColumn("own_b", _hashed(1, F.col("turns"), "b"))
                    .withColumn("span", F.floor(F.col("k") / SPAN)), "conversation_blocks")
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "span").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    ways = {"above_a": (F.bit_xor, "own_a"), "above_b": (F.bit_xor, "own_b"), "before": (F.sum, "chars")}
    spans = blocks.groupBy("conv_id", "span").agg(*(add(of).alias(name) for name, (add, of) in ways.items())).select(
        "conv_id", "span", *(F.coalesce(add(name).over(earlier), F.lit(0)).alias(f"_{name}") for name, (add, _) in ways.items()))
    inside = {name: F.coalesce(add(of).over(within), F.lit(0)) for name, (add, of) in ways.items()}
    return stored(
        blocks.join(spans, ["conv_id", "span"])
        .select("conv_id", "span", "k", "turns", "chars", "own_a", "own_b", (F.col("_before") + inside["before"]).alias("before"),
                *(F.col(f"_{x}").bitwiseXOR(inside[x]).alias(x) for x in ("above_a", "above_b")))
        .withColumn("a", F.col("above_a").bitwiseXOR(F.col("own_a"))).withColumn("b", F.col("above_b").bitwiseXOR(F.col("own_b")))
        .drop("own_a", "own_b"), "conversation_prefixes")


def _per_turn(blocks: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """A row per prefix that ends in one of these distinct blocks, with ``sums`` over the blocks that begin with it.

    Blocks with ``alone`` are unfolded as they are; the turns of the others meet.
    """
    def prefix(part: str, seed: int, n: Column) -> Column:
        inside = _hashed(seed, F.slice("turns", F.lit(1), n), part)
        return F.when(n > 0, F.col(f"above_{part}").bitwiseXOR(inside)).otherwise(F.col(f"above_{part}"))

    n = F.col("n_turns")
    every = (blocks.withColumn("n_turns", F.explode(F.sequence(F.lit(1), F.size("turns"))))
             .select("alone", *sums, prefix("a", 0, n).alias("a"), prefix("b", 1, n).alias("b"),
                     prefix("a", 0, n - 1).alias("_above_a"), prefix("b", 1, n - 1).alias("_above_b"),
                     (F.col("k") * BLOCK + n).alias("depth"),
                     F.aggregate(F.slice("turns", F.lit(1), n - 1), F.col("before"), lambda total, t: total + t["chars"]).alias("before"))
             .withColumnsRenamed({"_above_a": "above_a", "_above_b": "above_b"}))
    same = ["above_a", "above_b", "depth", "before"]
    met = every.where("not alone").groupBy(*_ID).agg(*(F.first(c).alias(c) for c in same), *(s.alias(c) for c, s in sums.items()))
    return every.where("alone").select(*_ID, *same, *sums).unionByName(met)


def _ends_digests(ends: DataFrame) -> DataFrame:
    """For each prefix in ``ends`` the SHA-256 digest of its conv_ids, ascending and comma-joined.

    Any number of conversations may end alike. Their ids are sorted over all
    tasks and joined into texts there; one task then only passes a prefix's
    texts on to the digest, one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = list(zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id")))), 0
            texts = []
            while at < len(rows):
                end = at + 1
                while end < len(rows) and end - at < JOINED and rows[end][:2] == rows[at][:2]:
                    end += 1
                texts.append((*rows[at], ",".join(str(r[2]) for r in rows[at:end])))
                at = end
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "first", "ids"), t)) for t in texts], schema=schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == now:
                    found.update(b",")
                else:
                    if found:
                        done.append((*now, found.hexdigest()))
                    now, found = (a, b), hashlib.sha256()
                found.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d)) for d in done], schema=digested)
        if found:
            yield pa.RecordBatch.from_pylist([{"a": now[0], "b": now[1], "ends_sha256": found.hexdigest()}], schema=digested)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    digested = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    by_id = ["a", "b", "conv_id"]
    texts = (ends.select(*by_id).repartitionByRange(*by_id).sortWithinPartitions(*by_id)
             .mapInArrow(join, "a long, b long, first long, ids string"))
    return (texts.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", order: Sequence[str] = ("turn",),
                role: str = "role", text: str = "text") -> DataFrame:
    """A row per distinct sequence of first turns (role and text), from the root, which has none.

    Returns ``conv_id``, the smallest conversation that begins so; ``depth``, the
    number of turns; ``parent_conv_id``, the parent's conv_id (null for the root);
    ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``, the
    nodes without children from here down; ``saved_tokens``, the characters that
    need no second pass from here down if each prefix is worked on once; and
    ``ends_sha256``, a digest of the conversations that end here.

    ``conversations`` may name more conversations, which have no turns. See
    :func:`numbered_turns` for nulls and ties. Without any conversation there is no root.
    """
    numbered = stored(numbered_turns(turns, conv_id, order, role, text), "numbered_turns")
    blocks = _blocks(numbered)
    every = numbered.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select(F.col(conv_id).cast("long").alias("conv_id")).where("conv_id is not null"))
    last = blocks.groupBy("conv_id").agg(F.max(F.struct("k", "a", "b", (F.col("before") + F.col("chars")).alias("chars"))).alias("last"))
    ended = stored(every.distinct().join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).cast("long").alias(c) for c in ("k", "a", "b", "chars"))), "conversation_ends")
    root = ended.agg(F.min("conv_id")).first()[0]

    # one copy of each block after the same predecessors, and whether no other one follows there
    copies = blocks.groupBy(*_ID).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in ("above_a", "above_b", "k", "before", "turns")))
    copies = stored(copies, "distinct_blocks")
    alone = (copies.groupBy("above_a", "above_b").agg(F.count("*").alias("_n"), F.min(F.struct(*_ID)).alias("_only"))
             .where("_n = 1").select("_only.*", F.lit(True).alias("alone")))
    copies = stored(copies.join(alone, _ID, "left").withColumn("alone", F.coalesce("alone", F.lit(False))), "compared_blocks")
    nodes = _per_turn(copies, {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")})
    top = ended.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in _ID), *(F.lit(None).cast("long").alias(c) for c in ("above_a", "above_b")),
        *(F.lit(0).cast("long").alias(c) for c in ("depth", "before")), "n_convs", "conv_id")
    nodes = stored(nodes.unionByName(top), "trie_nodes")

    # each node's children, and each child's parent
    children = nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, _ID, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie_parents")
    parents = nodes.where("n_children > 0").select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_rows"))
    nodes = stored(_join_values(nodes, parents, ["above_a", "above_b"], "_rows"), "trie_children")

    # A conversation is a node's smallest one from some depth on. What lies above that is shared with a smaller conversation.
    shared = nodes.where("conv_id != parent_conv_id").select("conv_id", F.col("before").alias("shared"))
    leaves = nodes.where("n_children = 0").select("conv_id", F.lit(1).alias("leaf"))
    values = stored(ended.join(shared, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", "k", F.when(F.col("conv_id") == F.lit(root), 0).otherwise(F.coalesce("shared", "chars")).alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")), "conversation_values")
    spread = values.withColumn("span", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("k") / SPAN)))).drop("k")
    totals = {"shared": F.sum("shared"), "leaf": F.sum("leaf"), "smallest": F.min("smallest")}
    named = [s.alias(c) for c, s in totals.items()]
    smallest = F.struct("conv_id", "shared").alias("smallest")
    summed = (blocks.select(*_ID, "conv_id", "span").join(spread, ["conv_id", "span"]).select(*_ID, "shared", "leaf", smallest)
              .groupBy(*_ID).agg(*named))
    sums = _per_turn(copies.join(summed, _ID), totals).select(*_ID, *totals).unionByName(
        values.select("shared", "leaf", smallest).agg(*named).select(*(F.lit(0).cast("long").alias(c) for c in _ID), *totals))
    return (nodes.join(sums, _ID).join(_ends_digests(ended), _ID, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaf").alias("n_leaves"),
        # all but the smallest conversation save what they share from this node's own turn on
        (F.col("shared") - F.col("smallest.shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
