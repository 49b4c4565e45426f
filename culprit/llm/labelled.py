"""Learning from labelled documents: all of them or a bounded sample, and a calibrated score."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.llm.tables import stored


@contextmanager
def filtering_before_shuffles(spark: SparkSession) -> Iterator[None]:
    """Joins that run within it drop rows without a partner before they shuffle the others.

    Spark has a Bloom filter for this, but by default uses it for tables of
    10 GB or more only, and sizes it for a million keys. Here it is used at any
    size and is as large as the session's own limits allow (8 MB by default), however
    many keys there are. What it lets through by chance is left to the join.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    settings = {"applicationSideScanSizeThreshold": "0", "creationSideThreshold": str(2 ** 63 - 1),
                "expectedNumItems": spark.conf.get(f"{prefix}maxNumItems"), "numBits": spark.conf.get(f"{prefix}maxNumBits")}
    before = {name: spark.conf.get(prefix + name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(prefix + name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> DataFrame:
    """``text``, ``label`` (0 or 1), ``weight`` and ``calibrates`` of at most ``per_class`` labelled documents per class.

    ``labels`` has a ``doc_id`` and the column ``label``; only its rows for
    which ``learn`` holds take part. The choice is random by doc_id and so the
    same in every run. ``weight`` is how many labelled rows a chosen one stands
    for; ``calibrates`` marks a quarter of the sample, so that a model and its
    calibration see different documents. Each text comes whole.
    """
    known = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    totals = dict(known.groupBy("label").count().collect())
    chosen = None
    for kind, total in sorted(totals.items()):
        some = (known.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                .withColumn("weight", F.lit(max(1.0, total / per_class))))
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        chosen = known.limit(0).withColumn("weight", F.lit(1.0))
    return stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                  .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).drop("doc_id"),
                  "training_sample")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> tuple[DataFrame, DataFrame]:
    """``text`` and ``label`` (0 or 1) of all labelled documents: three quarters to learn from, and the rest to calibrate.

    ``labels`` has a ``doc_id`` and the column ``label``; only its rows for
    which ``learn`` holds take part. The parts are cut by doc_id before the
    labels are joined, so each text is moved once.
    """
    known = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    texts = docs.select("doc_id", "text").where("text is not null")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    return tuple(texts.where(part).join(known.where(part), "doc_id").select("text", "label") for part in (~calibrates, calibrates))


def fit_logistic_rows(rows: DataFrame, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of a logistic regression of ``label`` on ``x``, from sums over all rows in each step.
    Without rows they are 0 and 1."""
    beta = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + F.exp(-(F.lit(float(beta[0])) + F.lit(float(beta[1])) * F.col("x"))))
        spread, miss, x = chance * (1 - chance), F.col("label") - chance, F.col("x")
        n, *sums = rows.agg(F.count("*"), *map(F.sum, (miss, miss * x, spread, spread * x, spread * x * x))).first()
        if not n:
            return 0.0, 1.0
        a, b, c, d, e = sums
        step = np.linalg.solve(np.array([[c + ridge, d], [d, e + ridge]]), np.array([a, b]) - ridge * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients of a weighted logistic regression of ``y`` on the columns of ``x``, the intercept first."""
    x, weight = np.column_stack([np.ones(len(x)), x]), np.asarray(weight, float)
    beta, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        chance = logistic(x @ beta)
        slope = x.T @ (weight * (y - chance)) - penalty @ beta
        step = np.linalg.solve((x * (weight * chance * (1 - chance))[:, None]).T @ x + penalty, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
