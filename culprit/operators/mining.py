"""Frequent itemsets: tokens that often occur together in lines, in sets of any size.

Each level runs the candidate step inside every basket: two frequent sets of a
basket that share all but their last token give one that is a token larger.
So only sets that occur are ever counted, and none with an infrequent part of
that kind. A basket is spread over join keys as a prefix group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.functions.tokens import tokens
from culprit.operators import candidates as C


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct token sets of the well-formed lines: ``items``, and ``times`` for the lines that have them."""
    items = F.array_sort(F.array_distinct(F.filter(tokens("line"), lambda t: t != "")))
    return (C.clean_lines(lines).where(F.instr("line", ",") > 0).select(items.alias("items"))
            .groupBy("items").agg(F.count("*").alias("times")))


def frequent_itemsets(lines: DataFrame, min_support: int, folder: str) -> DataFrame:
    """``itemset, n_tokens, support`` of every token set that at least ``min_support`` lines hold.

    A set's tokens are in byte order, joined by commas. Each level's sets, and
    the baskets that hold them, are tables in ``folder``.
    """
    spark = lines.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Written out, the baskets' numbers stay as they are when a task runs again.
    numbered = stored(baskets(lines).withColumn("basket", F.monotonically_increasing_id()), "baskets")
    found = numbered.select("basket", "times", F.lit("").alias("prefix"), F.explode("items").alias("item"))
    levels: list[DataFrame] = []
    while True:
        size = len(levels) + 1
        frequent = stored(found.groupBy("prefix", "item").agg(F.sum("times").alias("support"))
                          .where(F.col("support") >= min_support), f"frequent_{size}")
        # Prefixes begin with the comma that follows the first level's empty one.
        levels.append(frequent.select(F.expr("substring(concat_ws(',', prefix, item), 2)").alias("itemset"),
                                      F.lit(size).cast("bigint").alias("n_tokens"), "support"))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        kept = found.join(frequent, ["prefix", "item"], "left_semi")
        keys = ["basket", "times"]
        found = stored(C.next_records(C.generate_candidates(kept, keys), keys), f"in_baskets_{size + 1}")
