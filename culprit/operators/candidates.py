"""Candidate generation: the join step of Apriori over comma-separated records.

A record is a line cut at its last comma into ``prefix`` and ``item``. Records
that share a prefix form a group, and every pair of distinct items of a group
``item_a < item_b`` (UTF-8 byte order, Spark's string order) is a candidate.

Every function takes optional ``keys``: extra grouping columns that are carried
through, so the same code builds candidates per batch tag, per landing file or
per search trial.

Skew. One prefix may hold a large share of all records. Records are first
reduced to distinct ``(keys, prefix, item)`` rows with a partial (map-side)
aggregate, so repeats never cross the network twice. Pairs then come from an
equi-join of the distinct items with themselves on the prefix and a cell, which
stands for ``(bucket_a, bucket_b)``: a group of m items has ``b = ceil(m / hot_items)`` buckets (1 for
most groups), each item is hashed into one bucket and meets every bucket of
the other side, so each of the ``b * b`` join keys compares about
``hot_items ** 2`` pairs. A hot group is spread over many tasks, no task holds
more than a bounded slice of it, and no group is ever gathered into an array.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culprit.functions.tokens import is_record, item_of, prefix_of, strip_cr
from culprit.operators.splits import with_position

# Groups with more distinct items than this are expanded by the bucketed
# self-join instead of in one task.
HOT_ITEMS = 64

# The same for combinations of three items. Each item of a group of b buckets is
# repeated 3 * b * b times, so the buckets are larger.
HOT_ITEMS_OF_THREE = 256


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines as the jobs see them: one trailing carriage return removed."""
    return lines.withColumn("line", strip_cr("line"))


def well_formed(lines: DataFrame, keep: Sequence[str] = (), cleaned: bool = False) -> DataFrame:
    """Rows whose line holds a comma, as ``row_id, line`` plus ``keep``.
    Lines that are ``cleaned`` already lose no further carriage return."""
    extra = [k for k in keep if k != "line"]
    return ((lines if cleaned else clean_lines(lines))
            .where(is_record("line"))
            .select("row_id", *extra, "line"))


def records(lines: DataFrame, keep: Sequence[str] = (), cleaned: bool = False) -> DataFrame:
    """Cut well-formed lines at the last comma: ``row_id, prefix, item``."""
    wf = well_formed(lines, keep, cleaned)
    # A record's line is never null, so neither are its parts; saying so lets
    # the optimizer drop inferred null checks, which keeps every branch that
    # reads the distinct items on one shared shuffle.
    return wf.select("row_id", *keep,
                     F.coalesce(prefix_of("line"), F.lit("")).alias("prefix"),
                     F.coalesce(item_of("line"), F.lit("")).alias("item"))


def _g(keys: Sequence[str]) -> list[str]:
    return [*keys, "prefix"]


def distinct_items(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(keys, prefix, item)``; partial aggregation removes repeats
    before the shuffle, and the shuffle is keyed on the item too, so a hot
    prefix is spread over all partitions."""
    return recs.select(*_g(keys), "item").distinct()


def item_counts(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Records per ``(keys, prefix, item)``."""
    return recs.groupBy(*_g(keys), "item").agg(F.count("*").alias("n"))


def group_sizes(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_records`` (repeats counted) and ``n_items`` (distinct)."""
    return (item_counts(recs, keys)
            .groupBy(*_g(keys))
            .agg(F.sum("n").alias("n_records"), F.count("*").alias("n_items")))


def group_items(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every item of each group, repeats kept, sorted: ``items, n_records``.

    Items are counted first, so each group gathers one entry per distinct
    item and the repeats are expanded afterwards."""
    per = (item_counts(recs, keys)
           .groupBy(*_g(keys))
           .agg(F.sort_array(F.collect_list(F.struct("item", "n"))).alias("_c")))
    items = F.flatten(F.transform("_c", lambda x: F.array_repeat(x["item"], x["n"].cast("int"))))
    return per.select(*_g(keys), items.alias("items"),
                      F.aggregate("_c", F.lit(0).cast("bigint"),
                                  lambda acc, x: acc + x["n"]).alias("n_records"))


def concat_items(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each group's items, repeats kept, sorted and joined with ``;``."""
    return group_items(recs, keys).select(
        *_g(keys), F.array_join("items", ";").alias("items_text"))


def distinct_sorted_items(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each group's distinct items, sorted ascending."""
    return (distinct_items(recs, keys)
            .groupBy(*_g(keys))
            .agg(F.sort_array(F.collect_list("item")).alias("items")))


def filter_joinable_groups(recs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Groups with at least two distinct items, the only ones with candidates."""
    return distinct_sorted_items(recs, keys).where(F.size("items") >= 2)


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` with null equal to null, keeping one copy of the
    join columns. Null-safe equality still plans as a hash or sort-merge join."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def _hot_groups(items: DataFrame, keys: Sequence[str], hot_items: int) -> DataFrame:
    """Groups of more than ``hot_items`` distinct items with their bucket count ``_hb``."""
    sizes = items.groupBy(*_g(keys)).agg(F.count("*").alias("_m"))
    return (sizes.where(F.col("_m") > hot_items)
            .select(*_g(keys), F.ceil(F.col("_m") / F.lit(hot_items)).cast("int").alias("_hb")))


def _bucketed(items: DataFrame, keys: Sequence[str], hot_items: int) -> DataFrame:
    """Distinct items with ``_b``, the bucket count of their group: 1 for
    groups of at most ``hot_items`` items, else ``ceil(m / hot_items)``. Only
    hot groups are listed on the joined side, at most ``rows / hot_items`` of
    them; adaptive execution broadcasts that side when its measured size is
    small and keeps a shuffle join otherwise."""
    return (join_on(items, _hot_groups(items, keys, hot_items), _g(keys), "left")
            .withColumn("_b", F.coalesce(F.col("_hb"), F.lit(1)))
            .drop("_hb"))


def every_cell(n: Column, roles: int) -> Column:
    """The numbers of all ``n ** roles`` cells of a group of ``n`` buckets."""
    return F.sequence(F.lit(0).cast("bigint"), math.prod([n.cast("bigint")] * roles) - 1)


def _dealt(tagged: DataFrame, keys: Sequence[str], role: int, roles: int, name: str,
           keep: Sequence[str] = ()) -> DataFrame:
    """Items, as ``name``, on each cell ``_salt`` in which they may take the place
    ``role`` of a combination of ``roles`` items. A cell stands for one bucket
    per place, so a combination meets in exactly one cell."""
    n = F.col("_b").cast("bigint")
    bucket = F.pmod(F.xxhash64("item"), n)
    step = math.prod([n] * role) if role else F.lit(1).cast("bigint")
    cells = F.transform(every_cell(n, roles - 1),
                        lambda rest: rest + (rest - rest % step) * (n - 1) + bucket * step)
    return tagged.select(*_g(keys), *keep, F.explode(cells).alias("_salt"), F.col("item").alias(name))


def _meet(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join what was dealt to the same cells of a group."""
    same = [*keys, "prefix", "_salt"]
    r = right.withColumnsRenamed({c: f"_r_{c}" for c in same})
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) if c in keys else left[c] == r[f"_r_{c}"] for c in same]
    return left.join(r, cond).drop(*[f"_r_{c}" for c in same])


def _pairs_in_cells(tagged: DataFrame, keys: Sequence[str], roles: int = 2) -> DataFrame:
    """Pairs ``item_a < item_b`` of each group, left in the cells where they were
    joined, so that what is dealt to the same cells joins them without moving them.
    With more than two ``roles`` a pair is in every cell in which it may get further
    items. The few dealt items become very many rows, so the number of partitions is
    given: it would otherwise shrink to what suits the items."""
    smaller, larger = _dealt(tagged, keys, 0, roles, "item_a"), _dealt(tagged, keys, 1, roles, "item_b")
    if not keys:
        n = int(tagged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        smaller, larger = (side.repartition(n, "prefix", "_salt") for side in (smaller, larger))
    return _meet(smaller, larger, keys).where(F.col("item_a") < F.col("item_b"))


def _pairs(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs ``item_a < item_b`` of each group: a group of b buckets is b * b join
    keys, each comparing one bucket of smaller items with one bucket of larger ones."""
    return (join_on(_dealt(tagged, keys, 0, 2, "item_a"), _dealt(tagged, keys, 1, 2, "item_b"),
                    [*_g(keys), "_salt"])
            .where(F.col("item_a") < F.col("item_b"))
            .select(*_g(keys), "item_a", "item_b"))


def hot_hashes(items: DataFrame, keys: Sequence[str] = (), hot_items: int = HOT_ITEMS) -> DataFrame:
    """The hashes ``_group`` of groups of more than ``hot_items`` items, with their
    bucket count ``_hb``. Groups that share a hash by chance get more buckets than
    they need."""
    return (items.groupBy(F.xxhash64(*_g(keys)).alias("_group")).agg(F.count("*").alias("_m"))
            .where(F.col("_m") > hot_items)
            .select("_group", F.ceil(F.col("_m") / F.lit(hot_items)).cast("int").alias("_hb")))


def item_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str] = (),
               hot_items: int = HOT_ITEMS, hot: DataFrame | None = None) -> DataFrame:
    """Pairs ``(keys, prefix, x, y)`` of a left item and a different right
    item of the same group. Right items of a group with more than
    ``hot_items`` of them are hashed into buckets and each left item meets
    every bucket, so a hot group is again spread over many join keys.

    ``hot`` is ``hot_hashes`` of the right items, if the caller has written it:
    as long as that table is small, no item is moved to learn its group's buckets."""
    g = _g(keys)
    if hot is None:
        hot = hot_hashes(right, keys, hot_items)

    def bucketed(side: DataFrame, bucket: Column) -> DataFrame:
        return (side.withColumn("_group", F.xxhash64(*g)).join(hot, "_group", "left")
                .withColumn("_b", F.coalesce("_hb", F.lit(1)))
                .withColumn("_bk", bucket).drop("_group", "_hb", "_b"))

    lft = bucketed(left, F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
    r = bucketed(right, F.pmod(F.xxhash64("y"), F.col("_b")).cast("int"))
    return join_on(lft, r, [*g, "_bk"]).where(F.col("x") != F.col("y")).drop("_bk")


def generate_candidates(recs: DataFrame, keys: Sequence[str] = (),
                        hot_items: int = HOT_ITEMS) -> DataFrame:
    """Distinct ``(keys, prefix, item_a, item_b)`` with ``item_a < item_b``.

    Equal to ``SELECT DISTINCT a.prefix, a.item, b.item FROM records a JOIN
    records b ON a.prefix = b.prefix AND a.item < b.item``, without ever
    materialising pairs of repeated records or gathering a group in one row."""
    return _pairs(_bucketed(distinct_items(recs, keys), keys, hot_items), keys)


def expand_pairs(recs: DataFrame, keys: Sequence[str] = (),
                 hot_items: int = HOT_ITEMS) -> DataFrame:
    """Every pair of positions ``pos_a < pos_b`` of each group's sorted
    distinct items. The items are sorted over all tasks, and a position is how
    far an item is from its group's first, so no task sorts a whole group. The
    positions travel with the items into the pairs, which are never joined again."""
    g = _g(keys)
    items = with_position(distinct_items(recs, keys), [*g, "item"], "_at")
    ranked = join_on(items, items.groupBy(*g).agg(F.min("_at").alias("_first")), g).select(
        *g, F.struct((F.col("_at") - F.col("_first")).cast("int").alias("pos"), "item").alias("item"))
    return _pairs(_bucketed(ranked, keys, hot_items), keys).select(
        *g, F.col("item_a.pos").alias("pos_a"), F.col("item_b.pos").alias("pos_b"),
        F.col("item_a.item").alias("item_a"), F.col("item_b.item").alias("item_b"))


def next_records(cands: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Candidates as records one level up: prefix ``p,a`` and item ``b``."""
    return cands.select(*keys, F.concat_ws(",", "prefix", "item_a").alias("prefix"),
                        F.col("item_b").alias("item"))


def next_level_candidates(recs: DataFrame, keys: Sequence[str] = (),
                          hot_items: int = HOT_ITEMS_OF_THREE) -> DataFrame:
    """Run the candidate step twice: (k+2)-item candidates.

    A candidate ``(p, a, b)`` is a record ``b`` of the group ``p,a``, whose larger
    items are the items of ``p`` above ``b``. These are dealt to the cells in which
    the candidates are built, so the candidates, of which there are far more than
    items, never cross the network or reach a disk."""
    return _next_level(_bucketed(distinct_items(recs, keys), keys, hot_items), keys)


def _next_level(tagged: DataFrame, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    return (_meet(_pairs_in_cells(tagged, keys, 3), _dealt(tagged, keys, 2, 3, "_next", keep), keys)
            .where(F.col("item_b") < F.col("_next"))
            .select(*keys, *keep, F.concat_ws(",", "prefix", "item_a").alias("prefix"),
                    F.col("item_b").alias("item_a"), F.col("_next").alias("item_b")))


def next_level_with_group_size(recs: DataFrame, hot_items: int = HOT_ITEMS_OF_THREE) -> DataFrame:
    """(k+2)-item candidates with ``group_items``, the number of distinct items
    of the group they come from. The size travels with the items, so the
    output is not joined again."""
    items = distinct_items(recs)
    sizes = items.groupBy("prefix").agg(F.count("*").alias("group_items"))
    return _next_level(_bucketed(items, (), hot_items).join(sizes, "prefix"), keep=["group_items"])


def candidates_with(recs: DataFrame, others: DataFrame, hot_items: int = HOT_ITEMS) -> DataFrame:
    """Every candidate of a group with every row of ``others`` of the same
    ``prefix``. The other rows go to all cells of their group, where its
    candidates are built, so that no candidate is moved."""
    tagged = _bucketed(distinct_items(recs), (), hot_items)
    buckets = _hot_groups(distinct_items(recs), (), hot_items)
    dealt = (join_on(others, buckets, ["prefix"], "left")
             .withColumn("_salt", F.explode(every_cell(F.coalesce("_hb", F.lit(1)), 2))).drop("_hb"))
    return _meet(_pairs_in_cells(tagged, ()), dealt, ()).drop("_salt")


def output_id() -> Column:
    """Lower-case hex MD5 of ``prefix,item_a,item_b``."""
    return F.md5(F.concat_ws(",", "prefix", "item_a", "item_b"))


def with_output_ids(cands: DataFrame) -> DataFrame:
    return cands.select(output_id().alias("output_id"), "prefix", "item_a", "item_b")


def rendered(known_id: Column | None = None) -> Column:
    """``prefix: item_a,item_b-output_id``, the text form of a candidate."""
    return F.format_string("%s: %s,%s-%s", F.col("prefix"), F.col("item_a"),
                           F.col("item_b"), output_id() if known_id is None else known_id)


def render_candidates(cands: DataFrame) -> DataFrame:
    return cands.select(rendered().alias("rendered"))
