"""What broke on which day: the newly loaded rows behind faulty outputs that earlier input didn't give.

Whether a day's rows bring a new faulty candidate to a group follows from when
each item, and the fault token, first came to it. So causes come from
aggregates over first days, for all days at once, without a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.functions.tokens import FAULT_TOKEN, has_token
from culprit.operators.failure import FaultTokenTest


def first_days(recs: DataFrame) -> DataFrame:
    """``prefix, item``, the UTC ``load_day`` on which the item first came, and its smallest ``row_id`` of that day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    first = F.min(F.struct(day.alias("load_day"), "row_id")).alias("_first")
    return recs.where("loaded_at is not null").groupBy("prefix", "item").agg(first).select("prefix", "item", "_first.*")


def new_failure_causes(firsts: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """One cause per day and prefix with a new faulty candidate: ``load_day, prefix, rows``.

    ``rows`` are structs of row_id and item: one row where earlier items
    complete the candidate, else two.
    """
    row, is_token = F.struct("row_id", "item"), F.col("item") == F.lit(token)
    by_item = F.struct("item", "row_id")
    days = firsts.groupBy("prefix", "load_day").agg(
        F.min(by_item).alias("_low"), F.max(by_item).alias("_high"),
        F.min(F.when(is_token, row)).alias("_token"), F.min(F.when(~is_token, row)).alias("_other"))
    since = days.groupBy("prefix").agg(F.min("load_day").alias("_since"),
                                       F.min(F.when(F.col("_token").isNotNull(), F.col("load_day"))).alias("_token_since"))
    low, high = (F.struct(F.col(f"{c}.row_id"), F.col(f"{c}.item")) for c in ("_low", "_high"))
    known, token_known = F.col("_since") < F.col("load_day"), F.col("_token_since") < F.col("load_day")
    always = has_token("prefix", token)
    rows = (F.when(known & (always | token_known), F.array(low))
            .when(always & (F.col("_low.item") < F.col("_high.item")), F.array(low, high))
            .when(~always & known & F.col("_token").isNotNull(), F.array("_token"))
            .when(~always & F.col("_token").isNotNull() & F.col("_other").isNotNull(), F.array("_token", "_other")))
    return (days.join(since, "prefix").select("load_day", "prefix", F.array_sort(rows).alias("rows"))
            .where("rows is not null"))


def unconfirmed(causes: DataFrame, firsts: DataFrame, token: str = FAULT_TOKEN) -> DataFrame:
    """Causes that don't hold when tested again: with all their rows the earlier
    group must gain a faulty candidate, and with any one left out it must not."""
    test = FaultTokenTest(token)
    came = firsts.groupBy("prefix", F.col("load_day").alias("_day")).agg(
        F.count("*").alias("_n"), F.max((F.col("item") == F.lit(token)).cast("int")).alias("_t"))
    before = F.col("_day") < F.col("load_day")
    earlier = causes.join(came, "prefix").groupBy("load_day", "prefix", "rows").agg(
        F.coalesce(F.sum(F.when(before, F.col("_n"))), F.lit(0)).alias("_items"),
        F.coalesce(F.max(F.when(before, F.col("_t"))), F.lit(0)).alias("_had"))
    none, without = F.array().cast("array<struct<row_id:bigint,item:string>>"), F.transform(
        "rows", lambda out: F.filter("rows", lambda r: r["row_id"] != out["row_id"]))
    trials = earlier.select("*", F.posexplode(F.concat(F.array(none, F.col("rows")), without)).alias("_trial", "_set"))
    trials = trials.select("load_day", "prefix", "rows", "_trial", (F.col("_items") + F.size("_set")).alias("n_items"),
                           F.greatest("_had", F.exists("_set", lambda r: r["item"] == F.lit(token)).cast("int")).alias("_tok"))
    faulty = trials.select("load_day", "prefix", "rows", "_trial", test.n_faulty(trials).alias("_faulty"))
    return (faulty.groupBy("load_day", "prefix", "rows")
            .agg(F.max(F.when(F.col("_trial") == 0, F.col("_faulty"))).alias("_before"),
                 F.max(F.when(F.col("_trial") == 1, F.col("_faulty"))).alias("_with"),
                 F.max(F.when(F.col("_trial") > 1, F.col("_faulty"))).alias("_less"))
            .where("_with <= _before or _less > _before").select("load_day", "prefix", "rows"))


def localize_new_failures(recs: DataFrame, folder: str, token: str = FAULT_TOKEN) -> DataFrame:
    """Write and return the tested causes, a row per cause and input row:
    ``load_day, cause_id, row_id, prefix, item``. ``recs`` carry ``loaded_at``;
    those without it belong to no day and are left out."""
    spark = recs.sparkSession
    first_days(recs).write.parquet(f"{folder}/first_days")
    firsts = spark.read.parquet(f"{folder}/first_days")
    new_failure_causes(firsts, token).write.parquet(f"{folder}/untested")
    causes = spark.read.parquet(f"{folder}/untested")
    if not unconfirmed(causes, firsts, token).isEmpty():
        raise RuntimeError(f"causes in {folder}/untested don't hold when tested again")
    cause_id = F.array_join(F.transform("rows", lambda r: r["row_id"].cast("string")), "-")
    (causes.select("load_day", cause_id.alias("cause_id"), "prefix", F.explode("rows").alias("_row"))
     .select("load_day", "cause_id", "_row.row_id", "prefix", "_row.item").write.parquet(f"{folder}/causes"))
    return spark.read.parquet(f"{folder}/causes")
