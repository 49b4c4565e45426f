"""What different spellings of the same token do to the candidates.

Texts that differ in Unicode form, case or white space only are taken for the
same token. Cleaning them merges groups, which yields candidates that the job
misses, and merges items, which shows candidates that pair a token with itself.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from culprit.operators import candidates as C
from culprit.runtime import run_folder, written

#: Characters with Unicode's White_Space property, and the zero width space.
SPACES = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200C),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _clean(text: str) -> str:
    folded = unicodedata.normalize("NFKC", text).casefold()
    return folded.translate(dict.fromkeys(map(ord, SPACES)))


@F.pandas_udf(StringType())
def _clean_all(texts: pd.Series) -> pd.Series:
    return texts.map(_clean, na_action="ignore")


def cleaned(text: str) -> Column:
    """NFKC form, case folded, without white space. Only texts beyond ASCII, for
    which Spark has no function, pass through Python."""
    ascii_only = F.col(text).rlike(r"\A[\x00-\x7F]*\z")
    return F.coalesce(F.when(ascii_only, F.translate(F.lower(text), SPACES, "")),
                      _clean_all(F.when(~ascii_only, F.col(text))))


def with_several_spellings(items: DataFrame) -> DataFrame:
    """The items that cleaning merges with others: those of prefixes that become
    one (``prefix_merges``), and those that become one within their prefix
    (``item_merges``). The merged keys and then the items are written, so that
    Spark knows how few there are."""
    folder = run_folder(items.sparkSession, "several_spellings")
    prefixes = written(items.groupBy("clean_prefix").agg(F.min("prefix").alias("_lo"), F.max("prefix").alias("_hi"))
                       .where("_lo < _hi").select("clean_prefix", F.lit(True).alias("_prefix_merges")), f"{folder}/prefixes")
    # Items that share a hash by chance are taken along here and give no candidate later.
    hashed = items.withColumn("_hash", F.xxhash64("prefix", "clean_item"))
    hashes = written(hashed.groupBy("_hash").agg(F.count("*").alias("_n"))
                     .where("_n > 1").select("_hash", F.lit(True).alias("_item_merges")), f"{folder}/hashes")
    return written(hashed.join(prefixes, "clean_prefix", "left").join(hashes, "_hash", "left")
                   .where("_prefix_merges or _item_merges")
                   .select(*items.columns, F.coalesce("_prefix_merges", F.lit(False)).alias("prefix_merges"),
                           F.coalesce("_item_merges", F.lit(False)).alias("item_merges")), f"{folder}/items")


def spelling_impact(items: DataFrame) -> DataFrame:
    """``change, prefix, item_a, item_b`` from distinct ``prefix, item, clean_prefix, clean_item``.

    ``missed``: candidates of the cleaned records that no original candidate
    becomes. They only arise where several prefixes become one, so no other
    group is paired. ``made_up``: candidates whose items are one token.
    """
    several = with_several_spellings(items)
    merged = several.where("prefix_merges").select(
        F.col("clean_prefix").alias("prefix"), F.col("prefix").alias("spelled"), F.col("clean_item").alias("item"))
    pair = ["prefix", "item_a", "item_b"]
    missed = C.generate_candidates(merged).join(C.generate_candidates(merged, ["spelled"]), pair, "left_anti")
    made_up = C.generate_candidates(several.where("item_merges"), ["clean_item"])
    return missed.select(F.lit("missed").alias("change"), *pair).unionByName(
        made_up.select(F.lit("made_up").alias("change"), *pair))


def with_cleaned(recs: DataFrame) -> DataFrame:
    """Distinct items of the records with their cleaned texts."""
    return C.distinct_items(recs).select("prefix", "item", cleaned("prefix").alias("clean_prefix"),
                                         cleaned("item").alias("clean_item"))
