"""Per-request progress of localisation searches, from the trial log as a
stream.

Shipped-twice rows are dropped by the stream's own de-duplication state
(kept in its checkpoint). Each batch then folds its partial counts into the
previous batch's progress table and writes a new version named by the batch
id; root cases already counted are kept in a small table, so a search is
counted once whichever batch brings its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.operators.trials import TRIAL_COLUMNS
from culprit.sources.tables import SEARCH_TRIALS
from culprit.streaming.common import before, read_stream, run_available, write_epoch

PROGRESS = ("request_id bigint, trials bigint, failed_trials bigint, crashed_trials bigint, "
            "searches bigint, last_round int, elapsed_us bigint, last_started_at timestamp")
ROOTS = "request_id bigint, case_id bigint"


def _latest(spark: SparkSession, folder: str, epoch: int) -> DataFrame:
    prev = before(spark, f"{folder}/versions", epoch, f"{PROGRESS}, version bigint")
    if "version" not in prev.columns:
        return spark.createDataFrame([], PROGRESS)
    top = prev.agg(F.max("version")).first()[0]
    if top is None:
        return spark.createDataFrame([], PROGRESS)
    return prev.where(F.col("version") == top).drop("version")


def stream_search_progress(spark: SparkSession, trials_path: str, folder: str,
                           max_files: int | None = None) -> DataFrame:
    roots_dir = f"{folder}/roots"

    def batch(df: DataFrame, epoch: int):
        roots = (df.where(F.col("parent_case_id").isNull())
                 .select("request_id", "case_id").distinct())
        seen = before(spark, roots_dir, epoch, ROOTS)
        new_roots = roots.join(seen, ["request_id", "case_id"], "left_anti")
        write_epoch(new_roots, roots_dir, epoch)
        searches = (spark.read.parquet(f"{roots_dir}/epoch={epoch}")
                    .groupBy("request_id").agg(F.count("*").alias("searches")))
        part = (df.groupBy("request_id")
                .agg(F.count("*").alias("trials"),
                     F.sum(F.when(F.col("failed"), 1).otherwise(0)).alias("failed_trials"),
                     F.sum(F.col("failed").isNull().cast("long")).alias("crashed_trials"),
                     F.max("round").alias("last_round"),
                     F.coalesce(F.sum("elapsed_us"), F.lit(0)).alias("elapsed_us"),
                     F.max("started_at").alias("last_started_at"))
                .join(searches, "request_id", "left")
                .fillna(0, ["searches"]))
        merged = (_latest(spark, folder, epoch).unionByName(part)
                  .groupBy("request_id")
                  .agg(F.sum("trials").cast("bigint").alias("trials"),
                       F.sum("failed_trials").cast("bigint").alias("failed_trials"),
                       F.sum("crashed_trials").cast("bigint").alias("crashed_trials"),
                       F.sum("searches").cast("bigint").alias("searches"),
                       F.max("last_round").cast("int").alias("last_round"),
                       F.sum("elapsed_us").cast("bigint").alias("elapsed_us"),
                       F.max("last_started_at").alias("last_started_at")))
        write_epoch(merged.withColumn("version", F.lit(epoch).cast("bigint")),
                    f"{folder}/versions", epoch)

    src = read_stream(spark, trials_path, SEARCH_TRIALS, max_files).select(*TRIAL_COLUMNS)
    deduped = src.dropDuplicates(TRIAL_COLUMNS)
    run_available(deduped.writeStream.foreachBatch(batch), f"{folder}/checkpoint")
    return _latest(spark, folder, 1 << 62)
