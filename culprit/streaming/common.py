"""Shared pieces of the streaming jobs.

Each job is a Structured Streaming query whose ``foreachBatch`` writes the
batch's output into a folder named by the batch id, with overwrite. A batch
that is run again after a failure reads only state written by earlier batch
ids, so it writes exactly the same files: together with the query's
checkpoint this makes every output row appear once, across restarts.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path a file stream can watch: the last component as a one-name
    glob, which matches a single-file table as well as a folder."""
    head, tail = posixpath.split(path.rstrip("/"))
    return f"{head}/{{{tail}}}"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_path(path))


def before(spark: SparkSession, folder: str, epoch: int, schema: str) -> DataFrame:
    """Rows written by batches before ``epoch`` under ``folder/epoch=N``."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if "epoch" not in df.columns:
        return spark.createDataFrame([], schema)
    return df.where(F.col("epoch") < F.lit(epoch)).drop("epoch")


def write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
