"""What to look at, or set aside, before a search: tokens that go with failing
groups, and rows without which the rest of the input passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.functions.tokens import has_token, tokens
from culprit.operators import candidates as C
from culprit.operators.failure import FaultTokenTest, GroupTest


def rank_suspect_tokens(recs: DataFrame, test: GroupTest, folder: str) -> DataFrame:
    """Per token of a failing group, how many failing groups and how many
    groups hold it, and its score ``n_failing / sqrt(n_groups * failing
    groups)``: 1 for a token of every failing group and no other.

    The failing groups and their tokens are written to ``folder`` first. Other
    tokens are then dropped where the records are read, so only groups that hold a
    suspect are told apart and moved."""
    spark = recs.sparkSession
    test.failing_groups(recs).select("prefix").write.parquet(f"{folder}/failing_groups")
    failing = spark.read.parquet(f"{folder}/failing_groups")
    held = recs.select("prefix", F.explode(F.array_union(tokens(F.col("prefix")), F.array("item"))).alias("token"))
    held.join(failing, "prefix", "left_semi").select("token").distinct().write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")
    n_failing_groups = failing.count()
    return (held.join(suspects, "token", "left_semi").distinct()
            .join(failing.withColumn("_bad", F.lit(1)), "prefix", "left")
            .groupBy("token")
            .agg(F.count("_bad").alias("n_failing"), F.count("*").alias("n_groups"))
            .withColumn("score", F.col("n_failing") / F.sqrt(F.col("n_groups") * n_failing_groups)))


def rows_to_set_aside(recs: DataFrame, test: FaultTokenTest) -> DataFrame:
    """An irreducible set of records without which no group fails.

    A group whose prefix holds the fault token fails with any two distinct
    items, so only its most frequent item (ties: the smallest) stays. Of any
    other failing group, the records whose item is the token go. Putting any
    one record back makes its group fail again."""
    bad = recs.join(test.failing_groups(recs).select("prefix"), "prefix", "left_semi")
    in_prefix = has_token("prefix", test.token)
    stays = (C.item_counts(bad.where(in_prefix)).groupBy("prefix")
             .agg(F.min(F.struct((-F.col("n")).alias("n"), "item"))["item"].alias("_stays")))
    return (bad.join(stays, "prefix", "left")
            .where(F.when(in_prefix, F.col("item") != F.col("_stays"))
                   .otherwise(F.col("item") == F.lit(test.token)))
            .drop("_stays"))
