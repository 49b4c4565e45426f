"""Failure tests: does a set of records make the candidate job go wrong?

A test answers for many row sets at once. Its input is records carrying extra
key columns (a search trial, a landing file); its output is the distinct key
values whose records fail. The built-in tests never build candidates: whether
a prefix group yields a faulty, marked or mutated candidate depends only on the
group's distinct items and its prefix, so each test is two aggregates with
partial (map-side) aggregation, and a hot group costs no more than its
distinct items.

``CandidateDiffTest`` is the general form for a user-defined test: it runs the
correct and the changed job per key and compares their outputs as multisets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culprit.functions.tokens import (FAULT_TOKEN, REPLACEMENT_TOKEN, TRIGGER_TOKEN,
                                      WATCH_TOKEN, has_token)
from culprit.operators import candidates as C


def group_profile(recs: DataFrame, keys: Sequence[str] = (), token: str | None = None,
                  trigger: str | None = None) -> DataFrame:
    """Per ``(keys, prefix)``: ``n_records``, ``n_items`` (distinct), the
    smallest item, and whether ``token`` / ``trigger`` is one of the items."""
    g = [*keys, "prefix"]
    per_item = recs.groupBy(*g, "item").agg(F.count("*").alias("_n"))
    aggs = [F.sum("_n").alias("n_records"), F.count("*").alias("n_items"),
            F.min("item").alias("min_item")]
    if token is not None:
        aggs.append(F.max((F.col("item") == F.lit(token)).cast("int")).alias("_tok"))
    if trigger is not None:
        aggs.append(F.max((F.col("item") == F.lit(trigger)).cast("int")).alias("_trg"))
    return per_item.groupBy(*g).agg(*aggs)


_OVER_ROWS = {"min": F.min, "max": F.max}
_OF_TWO = {"min": F.least, "max": F.greatest}


def with_item_count(flags: DataFrame) -> DataFrame:
    """Add ``n_items``, 1 or 2 (for more as well), where the flags tell it."""
    if "min_item" not in flags.columns:
        return flags
    return flags.withColumn("n_items", F.when(F.col("min_item") < F.col("max_item"), 2).otherwise(1))


class GroupTest:
    """A failure test decided per prefix group; a key fails when any of its
    groups fails. ``group_fails`` reads ``n_items`` only as "one or at least
    two", so it works on the exact profile and on the cheaper flags.

    ``measures`` names what decides a group: smallest and largest values, which
    can be taken over parts of a group first and over the parts' values then. So
    the verdicts of many row sets made of the same parts need the rows once."""

    def group_fails(self, profile: DataFrame) -> Column:
        raise NotImplementedError

    def clue(self) -> Column:
        """True for the records without which a group passes, whatever else it
        holds. So a group with no such record needn't be looked at, nor any
        part of it."""
        return F.lit(True)

    def profile(self, recs: DataFrame, keys: Sequence[str]) -> DataFrame:
        return group_profile(recs, keys)

    def measures(self) -> dict[str, tuple[str, Column]]:
        """A group has two distinct items exactly when its smallest and largest
        items differ, so no distinct count (and no second shuffle) is needed."""
        return {"min_item": ("min", F.col("item")), "max_item": ("max", F.col("item"))}

    def flags(self, recs: DataFrame, keys: Sequence[str]) -> DataFrame:
        return with_item_count(recs.groupBy(*keys, "prefix").agg(
            *(_OVER_ROWS[kind](c).alias(name) for name, (kind, c) in self.measures().items())))

    def merged(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Flags of groups from the flags of their parts."""
        return with_item_count(parts.groupBy(*keys, "prefix").agg(
            *(_OVER_ROWS[kind](name).alias(name) for name, (kind, _) in self.measures().items())))

    def with_and_without(self, chunks: DataFrame, case: Sequence[str], chunk: str = "chunk") -> DataFrame:
        """From the flags of each chunk's groups: whether the chunk fails alone
        (``fails``), and whether its case fails without it (``fails_without``).

        What a group is without a chunk follows from running values over its
        chunks before and after, and a group that the chunk doesn't touch stays
        as it is in the whole case. So no row is repeated for a complement, and
        each window spans one group's chunks."""
        group = list(dict.fromkeys([*case, "prefix"]))
        measures = {name: kind for name, (kind, _) in self.measures().items()}
        up, down = (Window.partitionBy(*group).orderBy(o) for o in (F.col(chunk).asc(), F.col(chunk).desc()))
        before, after = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (up, down))
        rest = with_item_count(chunks.select(
            *group, chunk, self.group_fails(chunks).alias("_alone"), (F.row_number().over(up) == 1).alias("_first"),
            *(F.col(name).alias(f"_own{name}") for name in measures),
            *(_OF_TWO[kind](_OVER_ROWS[kind](name).over(before), _OVER_ROWS[kind](name).over(after)).alias(name)
              for name, kind in measures.items())))
        whole = with_item_count(rest.select(*group, chunk, "_alone", "_first", self.group_fails(rest).alias("_rest"), *(
            _OF_TWO[kind](f"_own{name}", name).alias(name) for name, kind in measures.items())))

        def count(condition: Column) -> Column:
            return F.sum(F.coalesce(condition, F.lit(False)).cast("long"))

        fails = self.group_fails(whole)
        per_chunk = whole.groupBy(*case, chunk).agg(
            count(F.col("_alone")).alias("_alone"), count(F.col("_rest")).alias("_rest"), count(fails).alias("_touched"),
            count(fails & F.col("_first")).alias("_begun"))
        untouched = F.sum("_begun").over(Window.partitionBy(*case)) - F.col("_touched")
        return per_chunk.select(*case, chunk, (F.col("_alone") > 0).alias("fails"),
                                ((F.col("_rest") > 0) | (untouched > 0)).alias("fails_without"))

    def failing_groups(self, recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        p = self.flags(recs, keys)
        return p.where(self.group_fails(p))

    def failing(self, recs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Distinct key values whose records fail."""
        return self.failing_groups(recs, keys).select(*keys).distinct()

    def __call__(self, recs: DataFrame) -> bool:
        """Plain form: one action, true when the records fail."""
        return bool(self.failing_groups(recs).limit(1).count())


class FaultTokenTest(GroupTest):
    """Fails when a candidate has the fault token as an item or as a whole
    token of its prefix. A group of m >= 2 distinct items has m(m-1)/2 faulty
    candidates when its prefix holds the token, else m - 1 when the token is
    one of its items, else none."""

    def __init__(self, token: str = FAULT_TOKEN):
        if not token:
            raise ValueError("the fault token must be a non-empty string")
        self.token = token

    def clue(self):
        return has_token("prefix", self.token) | (F.col("item") == F.lit(self.token))

    def profile(self, recs, keys):
        return group_profile(recs, keys, token=self.token)

    def measures(self):
        return super().measures() | {"_tok": ("max", (F.col("item") == F.lit(self.token)).cast("int"))}

    def n_faulty(self, p: DataFrame) -> Column:
        m = p["n_items"]
        return (F.when(m < 2, F.lit(0))
                .when(has_token(p["prefix"], self.token), m * (m - 1) / 2)
                .when(p["_tok"] == 1, m - 1)
                .otherwise(F.lit(0))).cast("bigint")

    def group_fails(self, p):
        return (p["n_items"] >= 2) & (has_token(p["prefix"], self.token) | (p["_tok"] == 1))


class MarkerTest(GroupTest):
    """Fails when a candidate's marked prefix ends in ``*``: the prefix holds
    the watched token, or already ends in ``*``."""

    def __init__(self, watch: str = WATCH_TOKEN):
        if not watch:
            raise ValueError("the watched token must be a non-empty string")
        self.watch = watch

    def clue(self):
        return has_token("prefix", self.watch) | F.col("prefix").endswith("*")

    def group_fails(self, p):
        return (p["n_items"] >= 2) & (has_token(p["prefix"], self.watch)
                                      | p["prefix"].endswith("*"))


class DifferentialTest(GroupTest):
    """Fails when the planted-bug job differs from the correct one. The bug
    rewrites a pair whose larger item is ``trigger``, so the outputs differ
    exactly when a group holds ``trigger`` and some smaller item."""

    def __init__(self, trigger: str = TRIGGER_TOKEN, replacement: str = REPLACEMENT_TOKEN):
        if not trigger or not replacement:
            raise ValueError("trigger and replacement must be non-empty strings")
        self.trigger, self.replacement = trigger, replacement

    def clue(self):
        return F.col("item") == F.lit(self.trigger)

    def profile(self, recs, keys):
        return group_profile(recs, keys, trigger=self.trigger)

    def measures(self):
        # Two boolean aggregates: the trigger is an item, and a smaller item
        # exists (which makes two distinct items). Fixed-width buffers keep
        # this a hash aggregate.
        t = F.lit(self.trigger)
        return {"_trg": ("max", (F.col("item") == t).cast("int")), "_below": ("max", (F.col("item") < t).cast("int"))}

    def group_fails(self, p):
        if self.trigger == self.replacement:
            return F.lit(False)
        if "_below" in p.columns:
            return (p["_trg"] == 1) & (p["_below"] == 1)
        return (p["n_items"] >= 2) & (p["_trg"] == 1) & (p["min_item"] < F.lit(self.trigger))


class CandidateDiffTest:
    """User-defined test in its general form: build candidates per key with
    the correct job and with ``change`` applied, and fail the keys whose two
    outputs differ as multisets."""

    def __init__(self, change: Callable[[DataFrame], DataFrame],
                 hot_items: int = C.HOT_ITEMS):
        self.change, self.hot_items = change, hot_items

    def failing(self, recs: DataFrame, keys: Sequence[str]) -> DataFrame:
        from culprit.operators.compare import PAIR, differing_keys
        good = C.generate_candidates(recs, keys, self.hot_items)
        return differing_keys(good, self.change(good), keys, PAIR)

    def __call__(self, recs: DataFrame) -> bool:
        return bool(self.failing(recs.withColumn("_k", F.lit(0)), ["_k"]).count())


def has_failure(recs: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """One row ``failed, n_faulty``; ``failed`` is false on empty input."""
    t = FaultTokenTest(token)
    p = t.profile(recs, ())
    return (p.agg(F.coalesce(F.sum(t.n_faulty(p)), F.lit(0)).cast("bigint").alias("n_faulty"))
            .select((F.col("n_faulty") > 0).alias("failed"), "n_faulty"))


def failing_files(lines: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """The failure test run on each landing file's own records."""
    recs = C.records(lines, keep=["source_file"])
    t = FaultTokenTest(token)
    p = t.profile(recs, ["source_file"])
    per_file = p.groupBy("source_file").agg(
        F.sum("n_records").alias("n_records"), F.sum(t.n_faulty(p)).alias("n_faulty"))
    files = lines.select("source_file").distinct()
    return (files.join(per_file, "source_file", "left")
            .select("source_file",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("n_faulty", F.lit(0)).cast("bigint").alias("n_faulty"))
            .withColumn("failed", F.col("n_faulty") > 0))
