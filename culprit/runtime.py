"""Where a job writes its tables.

Jobs write intermediate and output tables under the folder that the session
names in ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of an executor. Each run takes a fresh sub-folder, so a run
never overwrites or removes another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only when none is set (a local run)
    is one made under the system's temporary folder and set on the session."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base is None:
            if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="culprit-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{checkpoint_base(spark)}/culprit/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back. Spark then knows
    the table's size when it plans a join."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
