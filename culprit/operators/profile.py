"""Profiles of the input: group sizes, skew, record widths, token shapes and
loader hygiene (duplicates, re-deliveries, late files).

Group sizes come from two partial aggregates: records per ``(prefix, item)``,
then per prefix, so the largest group is summed across all partitions before
it meets one task. Estimates use HyperLogLog sketches, which merge
map-side and need one shuffle keyed by prefix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from culprit.functions.tokens import FAULT_TOKEN, TOKEN_SHAPE, tokens
from culprit.operators import candidates as C


def prefix_group_stats(recs: DataFrame) -> DataFrame:
    """Per prefix: records, distinct items and the candidates it will produce."""
    m = F.col("n_items")
    return C.group_sizes(recs).select(
        "prefix", F.col("n_records").cast("bigint"), m.cast("bigint").alias("n_items"),
        (m * (m - 1) / 2).cast("bigint").alias("n_candidates"))


def hot_prefixes(recs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest groups by records, ties by prefix. The ranking runs
    over one row per prefix, after the groups have been aggregated."""
    stats = prefix_group_stats(recs)
    top = stats.orderBy(F.col("n_records").desc(), F.col("prefix").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("prefix").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "prefix",
                      "n_records", "n_items", "n_candidates")


def approx_candidate_count(recs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of candidates: per prefix, a sketch of its distinct
    items gives m, and the estimate is the sum of m(m-1)/2. A sketch holds the few
    items of a small group as they are and has its full size, which ``rsd`` sets, only
    for large groups, so many small groups take little space. The estimate is zero exactly when
    no group has two items: a sketch may take two items for one, but a group's
    smallest and largest items tell whether it has more than one."""
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    per = recs.groupBy("prefix").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("item"), size)).alias("_n"),
        (F.min("item") < F.max("item")).alias("_two"))
    m = F.when(F.col("_two"), F.greatest("_n", F.lit(2))).otherwise(1).cast("double")
    return per.agg(F.coalesce(F.sum(m * (m - 1) / 2), F.lit(0.0)).alias("candidates"))


def approx_distinct_tokens(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct comma-separated tokens of all lines."""
    toks = (C.clean_lines(lines).where(F.col("line").isNotNull())
            .select(F.explode(tokens("line")).alias("t")))
    return toks.agg(F.approx_count_distinct("t", rsd).cast("double").alias("distinct_tokens"))


def record_width_profile(lines: DataFrame) -> DataFrame:
    """Records per width (tokens when split on every comma)."""
    wf = C.well_formed(lines)
    w = wf.select(F.size(tokens("line")).cast("int").alias("width"),
                  C.prefix_of("line").alias("prefix"))
    per = w.groupBy("width", "prefix").agg(F.count("*").alias("_n"))
    return per.groupBy("width").agg(F.sum("_n").cast("bigint").alias("n_records"),
                                    F.count("*").cast("bigint").alias("n_prefixes"))


def token_shape_violations(lines: DataFrame, fault_token: str = FAULT_TOKEN) -> DataFrame:
    """Tokens that are neither ``entryNum`` plus ASCII digits nor the fault
    token, with their row and position."""
    cl = C.clean_lines(lines.where(F.col("line") != ""))
    t = cl.select("row_id", F.posexplode(tokens("line")).alias("position", "token"))
    shaped = F.col("token").rlike(TOKEN_SHAPE.replace("$", r"\z")) | (F.col("token") == F.lit(fault_token))
    return t.where(~shaped).select("row_id", F.col("position").cast("int"), "token")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts held by two or more rows."""
    cl = C.clean_lines(lines).where(F.col("line").isNotNull())
    per_file = cl.groupBy("line", "source_file").agg(F.count("*").alias("_n"),
                                                     F.min("row_id").alias("_r"))
    return (per_file.groupBy("line")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count("*").cast("bigint").alias("n_files"),
                 F.min("_r").alias("first_row_id"))
            .where(F.col("n_rows") >= 2))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """File positions held by two or more rows, and whether their texts agree
    (null equal to null)."""
    g = (lines.groupBy("source_file", "line_no")
         .agg(F.count("*").cast("bigint").alias("n_rows"),
              F.min("loaded_at").alias("first_loaded_at"),
              F.max("loaded_at").alias("last_loaded_at"),
              F.sum(F.col("line").isNull().cast("long")).alias("_nulls"),
              F.min("line").alias("_lo"), F.max("line").alias("_hi"))
         .where(F.col("n_rows") >= 2))
    same = (F.col("_nulls") == F.col("n_rows")) | ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi")))
    return g.select("source_file", "line_no", "n_rows", "first_loaded_at", "last_loaded_at",
                    same.alias("same_text"))


def file_date(source_file) -> "F.Column":
    """Midnight UTC of the ``dt=YYYY-MM-DD`` in a landing path; null when the
    path has no valid date."""
    d = F.regexp_extract(source_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    day = F.unix_date(F.try_to_timestamp(d, F.lit("yyyy-MM-dd")).cast("date"))
    return F.when(d != "", F.timestamp_seconds(day.cast("long") * 86_400))


def late_lines(lines: DataFrame, min_hours: int = 48) -> DataFrame:
    """Rows loaded ``min_hours`` or more after the date of their file."""
    lag_us = F.unix_micros("loaded_at") - F.unix_micros(file_date(F.col("source_file")))
    t = lines.select("row_id", "source_file", "loaded_at", lag_us.alias("_lag"))
    return (t.where(F.col("_lag") >= F.lit(min_hours * 3_600_000_000))
            .select("row_id", "source_file", "loaded_at",
                    F.call_function("div", F.col("_lag"), F.lit(3_600_000_000)).alias("lag_hours")))


def candidate_skew_plan(recs: DataFrame, hot_items: int = C.HOT_ITEMS) -> DataFrame:
    """How the candidate job splits each group larger than ``hot_items``: its
    bucket count b, the b * b join keys it becomes, and the pairs per key
    (rounded up). Read before a run to see the largest task it will make."""
    stats = prefix_group_stats(recs).where(F.col("n_items") > hot_items)
    b = F.ceil(F.col("n_items") / F.lit(hot_items)).cast("bigint")
    return (stats.withColumn("buckets", b)
            .withColumn("join_keys", F.col("buckets") * F.col("buckets"))
            .withColumn("pairs_per_key",
                        F.ceil(F.col("n_candidates") / F.col("join_keys")).cast("bigint"))
            .select("prefix", "n_records", "n_items", "buckets", "join_keys",
                    "n_candidates", "pairs_per_key"))
