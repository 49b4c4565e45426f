"""Provenance over id columns: which input rows an output came from.

Every candidate is built from a whole prefix group, so lineage is kept as two
edge sets, record to group and group to output, instead of input-to-output
edges, whose number is cubic in the size of a group. Tracing back is a semi
join on the prefix with the failing groups, which the group-level failure test
finds without building any candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.functions.tokens import FAULT_TOKEN, has_token
from culprit.operators import candidates as C
from culprit.operators.failure import FaultTokenTest, GroupTest
from culprit.runtime import run_folder, written


def lineage_edges(recs: DataFrame, cands: DataFrame) -> DataFrame:
    """``(stage, src_id, dst_id)``: record row id to prefix, prefix to output id."""
    to_group = recs.select(F.lit("record_to_group").alias("stage"),
                           F.col("row_id").cast("string").alias("src_id"),
                           F.col("prefix").alias("dst_id"))
    to_output = cands.select(F.lit("group_to_output").alias("stage"),
                             F.col("prefix").alias("src_id"),
                             C.output_id().alias("dst_id"))
    return to_group.unionByName(to_output)


def failing_prefixes(recs: DataFrame, test: GroupTest | None = None) -> DataFrame:
    """Distinct prefixes whose groups fail the test."""
    test = test or FaultTokenTest()
    return test.failing_groups(recs).select("prefix")


def trace_back(recs: DataFrame, test: GroupTest | None = None) -> DataFrame:
    """Every record of every group that yields a failing output: harmless rows
    and repeats of the group come too."""
    return recs.join(failing_prefixes(recs, test), "prefix", "left_semi")


def trace_step_back(recs: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """One stage back from faulty outputs: the groups that produced them."""
    t = FaultTokenTest(token)
    p = t.profile(recs, ())
    return (p.where(t.group_fails(p))
            .select("prefix", F.col("n_records").cast("bigint"),
                    F.col("n_items").cast("bigint"), t.n_faulty(p).alias("n_faulty")))


def matched_picks(recs: DataFrame, picks: DataFrame) -> DataFrame:
    """The distinct ``(prefix, item_a, item_b)`` of ``picks`` that are
    candidates of the records, found without building candidates."""
    items = C.distinct_items(recs)
    return (picks.select("prefix", "item_a", "item_b").where("item_a < item_b").distinct()
            .join(items.withColumnRenamed("item", "item_a"), ["prefix", "item_a"], "left_semi")
            .join(items.withColumnRenamed("item", "item_b"), ["prefix", "item_b"], "left_semi")
            .select("prefix", "item_a", "item_b"))


def trace_picked(recs: DataFrame, matched: DataFrame) -> DataFrame:
    """Every record behind the picked candidates ``matched``: all records of
    their groups, with the group's number of picks and whether the record's
    own item is in one of them."""
    per_group = matched.groupBy("prefix").agg(F.count("*").alias("n_picks"))
    picked = (matched.select("prefix", F.explode(F.array("item_a", "item_b")).alias("item"))
              .distinct().withColumn("_in", F.lit(True)))
    return (recs.join(per_group, "prefix").join(picked, ["prefix", "item"], "left")
            .withColumn("in_pick", F.coalesce("_in", F.lit(False))).drop("_in"))


def picked_groups(recs: DataFrame, matched: DataFrame) -> DataFrame:
    """One stage back from the picked candidates ``matched``: their groups, with
    how many candidates were picked (``n_chosen``) and how many the group gives
    (``n_outputs``), which follows from its distinct items."""
    chosen = matched.groupBy("prefix").agg(F.count("*").alias("n_chosen"))
    m = F.count("*")
    return (C.distinct_items(recs.join(chosen, "prefix", "left_semi"))
            .groupBy("prefix").agg((m * (m - 1) / 2).cast("bigint").alias("n_outputs"))
            .join(chosen, "prefix").select("prefix", "n_chosen", "n_outputs"))


def trace_groups_back(recs: DataFrame, groups: DataFrame) -> DataFrame:
    """From groups, filtered as the caller likes, on to all their records; the groups' columns come along."""
    return recs.join(groups, "prefix")


def trace_rows_forward(recs: DataFrame, sources: DataFrame) -> DataFrame:
    """From each chosen record (``row_id, prefix``) to every candidate of its
    group, the group being the unit of lineage. Only the groups of chosen
    records are paired, and the chosen records go to where the pairs are built:
    a hot group meets in many tasks, and its candidates are never moved."""
    chosen = recs.join(sources.select("prefix").distinct(), "prefix", "left_semi")
    return C.candidates_with(chosen, sources.select("row_id", "prefix")).select(
        "row_id", "prefix", "item_a", "item_b")


def trace_forward(recs_with_line: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """From records whose line holds ``token`` to every candidate of their group."""
    return trace_rows_forward(recs_with_line, recs_with_line.where(has_token("line", token)))


def withdrawal_impact(recs: DataFrame) -> DataFrame:
    """Candidates that vanish when one ``source_file`` is withdrawn: those with
    an item that its group has from that file alone. Pairs are built only
    around such items. The items and the list of hot groups are written, so
    items are moved only once more, to where they are paired."""
    folder = run_folder(recs.sparkSession, "withdrawal_impact")
    items = written(recs.groupBy("prefix", "item")
                    .agg(F.min("source_file").alias("_lo"), F.max("source_file").alias("_hi"))
                    .select("prefix", "item", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_sole")),
                    f"{folder}/items")
    hot = written(C.hot_hashes(items), f"{folder}/hot")
    left = (items.where("_sole is not null")
            .select("prefix", F.col("item").alias("x"), F.col("_sole").alias("source_file")))
    right = items.select("prefix", F.col("item").alias("y"), F.col("_sole").alias("_other"))
    # With both items from the same file alone, the pair is listed from its smaller item.
    twice = F.col("source_file").eqNullSafe(F.col("_other")) & (F.col("y") < F.col("x"))
    return (C.item_pairs(left, right, hot=hot).where(~twice)
            .select("source_file", "prefix", F.least("x", "y").alias("item_a"),
                    F.greatest("x", "y").alias("item_b")))


def stage_counts(lines: DataFrame, recs: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """Rows at each stage of the job, from one pass of aggregates. Candidate
    and faulty counts come from group sizes (m(m-1)/2 per group), which equal
    the counts of the distinct outputs without building them."""
    t = FaultTokenTest(token)
    p = t.profile(recs, ())
    m = F.col("n_items")
    totals = p.agg(
        F.sum("n_records").alias("records"), F.count("*").alias("groups"),
        F.sum((m >= 2).cast("long")).alias("joinable_groups"),
        F.sum((m * (m - 1) / 2).cast("long")).alias("candidates"),
        F.sum(t.n_faulty(p)).alias("faulty"),
        F.sum(F.when(t.group_fails(p), F.col("n_records")).otherwise(0)).alias("traced"))
    names = ["records", "groups", "joinable_groups", "candidates", "faulty", "traced"]
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows"))
        for n in names])).alias("s")).select("s.*")
    n_lines = lines.agg(F.count("*").cast("bigint").alias("rows")).select(
        F.lit("lines").alias("stage"), "rows")
    return n_lines.unionByName(stacked)
