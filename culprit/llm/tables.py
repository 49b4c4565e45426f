"""Helpers that the operators share: stored intermediate tables and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culprit.runtime import run_folder

#: Leading bits of a row's hash that name its bucket within a group.
BUCKET_BITS = 12


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's checkpoint storage and read it back.

    What follows starts from the files: a lost executor costs no more than its
    own tasks, nothing is computed twice, and Spark knows the table's true
    size, so it broadcasts the table in joins only if it is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(rows: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's rows that precede a row.

    ``key`` is a 64-bit hash that orders the rows of a group. Its leading bits
    cut every group into buckets of near equal numbers of rows, so a group
    that holds most of the table is still sorted by thousands of tasks. One
    aggregate gives each bucket's sum, a window over those sums gives where a
    bucket starts, and a window within the bucket does the rest.
    ``group`` may be null; rows with equal keys come in any order.
    """
    bucketed = rows.withColumn("_bucket", F.shiftrightunsigned(key, 64 - BUCKET_BITS).cast("int"))
    sums = bucketed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_place")) \
        .agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_place", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_place")))
            .withColumn("before", F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_group", "_place", "_start", "_bucket"))


def known_text(text: str | Column) -> Column:
    """The text, null counted as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
