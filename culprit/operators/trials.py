"""Reports over the log of past localisation searches.

The log is shipped by workers, so some rows arrive twice (identical) and some
out of time order. Every report starts from the distinct rows; order of
arrival never matters.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIAL_COLUMNS = ["request_id", "case_id", "parent_case_id", "round", "kind", "chunks",
                 "chunk_index", "case_rows", "trial_rows", "failed", "started_at",
                 "elapsed_us", "host"]


def trial_log_dedupe(trials: DataFrame) -> DataFrame:
    """Distinct rows, comparing all columns with null equal to null."""
    return trials.select(*TRIAL_COLUMNS).distinct()


def search_report(trials: DataFrame) -> DataFrame:
    t = trial_log_dedupe(trials)
    return (t.groupBy("request_id", "round", "kind")
            .agg(F.count("*").cast("bigint").alias("trials"),
                 F.sum(F.when(F.col("failed"), 1).otherwise(0)).cast("bigint").alias("failed"),
                 F.sum(F.col("failed").isNull().cast("long")).alias("crashed"),
                 F.sum("trial_rows").cast("bigint").alias("rows_tested"),
                 F.max("case_rows").cast("bigint").alias("max_case_rows"),
                 F.coalesce(F.sum("elapsed_us"), F.lit(0)).cast("bigint").alias("elapsed_us")))


def slowest_trials(trials: DataFrame, k: int = 3, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` slowest reported trials of each request. One request may hold
    a large share of the log, so the ranking runs in two steps: the top ``k``
    of each (request, hash bucket), then the top ``k`` of those at most
    ``k * salt_buckets`` rows per request. Every window partition is bounded."""
    t = trial_log_dedupe(trials).where(F.col("elapsed_us").isNotNull())
    order = [F.col("elapsed_us").desc(), F.col("case_id").asc(), F.col("kind").asc(),
             F.col("chunk_index").asc_nulls_first(), F.col("started_at").asc()]
    salted = t.withColumn("_s", F.pmod(F.xxhash64(*TRIAL_COLUMNS), F.lit(salt_buckets)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("request_id", "_s").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_s"))
    w = Window.partitionBy("request_id").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("request_id", "rank", "case_id", "kind", "chunk_index", "elapsed_us"))


def approx_trial_latency_percentiles(trials: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile durations per kind of trial, from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    t = trial_log_dedupe(trials).where(F.col("elapsed_us").isNotNull())
    q = F.percentile_approx("elapsed_us", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("kind").agg(F.count("*").cast("bigint").alias("n"), q.alias("_q"))
            .select("kind", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def search_depth_per_request(trials: DataFrame) -> DataFrame:
    t = trial_log_dedupe(trials)
    return (t.groupBy("request_id")
            .agg(F.count_distinct(F.when(F.col("parent_case_id").isNull(), F.col("case_id")))
                 .cast("bigint").alias("searches"),
                 F.max("round").alias("max_round"),
                 F.min(F.when(F.col("failed"), F.col("trial_rows")))
                 .alias("smallest_failing_rows"),
                 F.sum(F.col("kind").isin("chunk", "complement").cast("long")).alias("tests")))


def branch_members(trials: DataFrame, folder: str) -> DataFrame:
    """``branch, case_id``: every case with itself and all cases cut from it, over any number of cuts.

    Each round joins the pairs found so far with themselves, which doubles the
    number of cuts they span; pairs that form a circle are found once. Rounds
    are tables in ``folder``.
    """
    spark = trials.sparkSession
    pairs = trials.select(F.explode(F.array("case_id", "parent_case_id")).alias("branch"), "case_id") \
        .where("branch is not null").join(trials.select(F.col("case_id").alias("branch")), "branch", "left_semi")
    known = 0
    for step in itertools.count():
        pairs.distinct().write.parquet(f"{folder}/pairs_{step}")
        found = spark.read.parquet(f"{folder}/pairs_{step}")
        if (n := found.count()) == known:
            return found
        known = n
        pairs = found.withColumnRenamed("case_id", "_via").join(
            found.withColumnRenamed("branch", "_via"), "_via").select("branch", "case_id")


def search_cost_by_branch(trials: DataFrame, folder: str) -> DataFrame:
    """What each case cost together with everything cut from it. Trials are
    summed per case first, so only one row per case meets its branches."""
    t = trial_log_dedupe(trials)
    per_case = t.groupBy("case_id").agg(
        F.count("*").alias("trials"), F.sum(F.when(F.col("failed"), 1).otherwise(0)).alias("failed"),
        F.coalesce(F.sum("elapsed_us"), F.lit(0)).alias("elapsed_us"),
        F.min(F.when(F.col("failed"), F.col("trial_rows"))).cast("bigint").alias("smallest_failing_rows"))
    return (branch_members(t, folder).join(per_case, "case_id").groupBy(F.col("branch").alias("case_id"))
            .agg(F.count("*").alias("cases"), *(F.sum(c).cast("bigint").alias(c) for c in ("trials", "failed", "elapsed_us")),
                 F.min("smallest_failing_rows").alias("smallest_failing_rows")))


def requests_without_trials(requests: DataFrame, trials: DataFrame) -> DataFrame:
    r = requests.dropDuplicates(["request_id"]).select("request_id", "job", "submitted_at")
    return r.join(trials.select("request_id"), "request_id", "left_anti")


def orphan_trials(requests: DataFrame, trials: DataFrame) -> DataFrame:
    t = trial_log_dedupe(trials).join(requests.select("request_id"), "request_id", "left_anti")
    return (t.groupBy("request_id")
            .agg(F.count("*").cast("bigint").alias("n_trials"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("started_at").alias("last_started_at")))


def host_trial_stats(trials: DataFrame) -> DataFrame:
    t = trial_log_dedupe(trials)
    return (t.groupBy("host")
            .agg(F.count("*").cast("bigint").alias("trials"),
                 F.sum(F.col("failed").isNull().cast("long")).alias("crashed"),
                 F.sum(F.col("elapsed_us").isNull().cast("long")).alias("unreported"),
                 F.coalesce(F.sum("elapsed_us"), F.lit(0)).cast("bigint").alias("elapsed_us"),
                 F.max("elapsed_us").alias("max_elapsed_us")))
