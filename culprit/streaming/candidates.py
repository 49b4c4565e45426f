"""Streaming candidates and faulty-output alerts.

State is a table of seen records ``(prefix, item, first_at, row_id)``, one
folder per batch. A batch's new records are those not seen before; its new
candidates pair each new item with every earlier or new item of the same
prefix (salted for hot prefixes), so a candidate is emitted in the batch that
brings its second item, and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.functions.tokens import has_token
from culprit.operators import candidates as C
from culprit.sources.tables import ITEMSET_LINES
from culprit.streaming.common import before, read_stream, run_available, write_epoch

SEEN = "prefix string, item string, first_at timestamp, row_id bigint, new boolean"


def _new_pairs(spark: SparkSession, batch: DataFrame, epoch: int, state: str, token: str | None = None):
    """Write the batch's new items to the state and return
    ``(prefix, item_a, item_b, row_id)`` for candidates the batch completes,
    with a ``token`` only for those that it makes faulty."""
    recs = C.records(batch, keep=["loaded_at"])
    arrived = recs.groupBy("prefix", "item").agg(
        F.min("loaded_at").alias("first_at"), F.min("row_id").alias("row_id"))
    # Every batch records its arrivals, so later rows with earlier load
    # times are kept; ``new`` marks the batch in which an item first came.
    old = before(spark, state, epoch, SEEN).where("new")
    flagged = (arrived.join(old.select("prefix", "item", F.lit(True).alias("_o")),
                            ["prefix", "item"], "left")
               .withColumn("new", F.col("_o").isNull()).drop("_o"))
    write_epoch(flagged, state, epoch)
    new = spark.read.parquet(f"{state}/epoch={epoch}").where("new")
    x = new.select("prefix", F.col("item").alias("x"), F.col("row_id"))
    y = (old.select("prefix", F.col("item").alias("y"), F.lit(False).alias("yn"))
         .unionByName(new.select("prefix", F.col("item").alias("y"), F.lit(True).alias("yn"))))
    pairs = (C.item_pairs(x, y) if token is None else _faulty_pairs(x, y, token)).where(
        ~F.col("yn") | (F.col("x") < F.col("y")))
    return pairs.select("prefix", F.least("x", "y").alias("item_a"),
                        F.greatest("x", "y").alias("item_b"), "row_id")


def _faulty_pairs(x: DataFrame, y: DataFrame, token: str) -> DataFrame:
    """The faulty ones of ``item_pairs``, without building the others: all pairs
    where the prefix holds the token, elsewhere those of the token with another item."""
    whole, fault = has_token("prefix", token), F.lit(token)
    left, right = x.where(~whole), y.where(~whole)
    return (C.item_pairs(x.where(whole), y.where(whole))
            .unionByName(left.where(F.col("x") == fault).join(right.where(F.col("y") != fault), "prefix"))
            .unionByName(left.where(F.col("x") != fault).join(right.where(F.col("y") == fault), "prefix")))


def stream_candidates(spark: SparkSession, lines_path: str, folder: str,
                      max_files: int | None = None) -> DataFrame:
    """Emit each candidate once, in the batch that completes it. Returns the
    output table: the union of everything emitted so far."""
    state, out = f"{folder}/seen", f"{folder}/candidates"

    def batch(df: DataFrame, epoch: int):
        pairs = _new_pairs(spark, df, epoch, state)
        write_epoch(pairs.select("prefix", "item_a", "item_b"), out, epoch)

    src = read_stream(spark, lines_path, ITEMSET_LINES, max_files)
    run_available(src.writeStream.foreachBatch(batch), f"{folder}/checkpoint")
    return before(spark, out, 1 << 62, "prefix string, item_a string, item_b string")


def stream_faulty_outputs(spark: SparkSession, lines_path: str, folder: str,
                          token: str = "entryNumA", max_files: int | None = None) -> DataFrame:
    """One alert per faulty candidate, with the row that completed it.
    ``first_seen_at`` is read from the record state, so a late row with an
    earlier load time moves it back and the result does not depend on
    arrival order."""
    state, out = f"{folder}/seen", f"{folder}/alerts"

    def batch(df: DataFrame, epoch: int):
        pairs = _new_pairs(spark, df, epoch, state, token)
        write_epoch(pairs.withColumnRenamed("row_id", "completed_by"), out, epoch)

    src = read_stream(spark, lines_path, ITEMSET_LINES, max_files)
    run_available(src.writeStream.foreachBatch(batch), f"{folder}/checkpoint")
    alerts = before(spark, out, 1 << 62,
                    "prefix string, item_a string, item_b string, completed_by bigint")
    seen = before(spark, state, 1 << 62, SEEN)
    return alerts_with_times(alerts, seen)


def alerts_with_times(alerts: DataFrame, seen: DataFrame) -> DataFrame:
    """Alerts with the time at which both of their items were there. The alerts
    of a large group repeat its items, so their files are far smaller than the
    rows in memory: merge joins keep them from being broadcast by file size."""
    first = seen.groupBy("prefix", "item").agg(F.min("first_at").alias("t"))
    a = first.select("prefix", F.col("item").alias("item_a"), F.col("t").alias("ta"))
    b = first.select("prefix", F.col("item").alias("item_b"), F.col("t").alias("tb"))
    return (alerts.join(a.hint("merge"), ["prefix", "item_a"]).join(b.hint("merge"), ["prefix", "item_b"])
            .select("prefix", "item_a", "item_b",
                    F.greatest("ta", "tb").alias("first_seen_at")))
