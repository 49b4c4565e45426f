"""Mixing sources to target weights: how many words each source gives to a
training mix, and which documents give them.

Every document gets a hash-random key. Within its source the documents are
sorted by that key, prefix sums of their sizes tell where each one lies, and
the source is cut where its budget ends. A budget above the source's size
repeats the source as a whole first (an epoch) and cuts the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culprit.llm.tables import known_text, running_totals, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(known_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has a ``source`` and a ``size`` per document. The mix holds
    ``share`` times all words. Sources in code point order, null last, take the
    weights in turn. No target exceeds ``most_epochs`` times its source; what
    is cut off there goes to the other sources by weight.

    With a common level L, a source's target is the smaller of its limit and
    L times its weight. Sources reach their limits in order of limit / weight,
    so L is the largest of (words left / weight left) over the prefixes of
    that order. The windows run over one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_rank", F.row_number().over(by_name) - 1)
               .withColumn("_weight", weight)
               .withColumn("_limit", F.col("source_size") * F.lit(float(most_epochs))))
    everywhere = Window.partitionBy()
    filled = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    unfilled = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank").rowsBetween(0, Window.unboundedFollowing)
    return (sources
            .withColumn("_left", F.sum("source_size").over(everywhere) * F.lit(float(share))
                        - F.coalesce(F.sum("_limit").over(filled), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.sum("_weight").over(unfilled))
            .withColumn("_level", F.max("_level").over(everywhere))
            .select("source", "source_size",
                    F.least(F.col("_limit"), F.col("_level") * F.col("_weight")).alias("target")))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", weights: Sequence[float] = WEIGHTS,
                share: float = SHARE, most_epochs: float = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns a row per input row: ``document`` (a struct of all its columns, so
    no name can clash), ``size``, ``source_size``, ``target``, ``taken`` and
    ``passes``. ``taken`` counts repeats; over a source it sums to the target,
    rounded, because the document at the cut gives only the words up to it.
    ``passes`` is how often to write the document if only whole ones are wanted.

    A null source is a source of its own. Documents without words give none;
    they are written as often as their neighbours. Rows equal in every column
    may swap their results. An empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), size.alias("size")) \
        .withColumn("_key", F.xxhash64(F.lit(seed), "document"))
    targets = stored(source_targets(rows, weights, share, most_epochs), "mix_targets")
    placed = running_totals(rows, "source", "_key", "size")
    targets = targets.withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.col("_budget") - F.col("_epochs") * F.col("source_size") - F.col("before"), F.lit(0))
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_budget", budget).withColumn("_epochs", epochs).withColumn("_rest", rest)
            .select("document", "size", "source_size", "target",
                    (F.col("_epochs") * F.col("size") + F.least("size", "_rest")).cast("long").alias("taken"),
                    (F.col("_epochs") + ((F.col("_rest") > 0) & (2 * F.col("_rest") >= F.col("size"))).cast("int"))
                    .cast("int").alias("passes")))


def write_out(mixed: DataFrame) -> DataFrame:
    """The mix's documents with their own columns, each as often as the mix passes over it."""
    return (mixed.where("passes > 0").select("document", F.explode(F.sequence(F.lit(1), "passes")).alias("_pass"))
            .select("document.*"))
