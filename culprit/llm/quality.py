"""Text quality by compression: a text is good if a dictionary of good texts
compresses it better than a dictionary of bad ones does.

Both dictionaries are Zstandard dictionaries built from labelled texts. The
difference of the compressed sizes, per byte of text, is turned into a chance
by a logistic regression on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culprit.llm.labelled import fit_logistic, logistic, training_sample
from culprit.llm.tables import known_text

#: Texts are compressed in pieces of so many bytes: a dictionary helps at the start of what it is used for.
PIECE = 1024
DICTIONARY = 32768
#: Labelled documents of each class to learn from, at most.
PER_CLASS = 2000


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[at:at + PIECE] for at in range(0, len(data), PIECE)]


class CompressedDifference:
    """How many bytes fewer the good dictionary needs than the bad one, per byte of a text; 0 for an empty text."""

    def __init__(self, bad: bytes, good: bytes):
        self._compressors = []
        for data in (bad, good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                                              write_dict_id=False))

    def __call__(self, text: str) -> float:
        pieces = _pieces(text)
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / max(1, sum(map(len, pieces)))


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, and the calibration's intercept and slope. Without dictionaries every score is the base rate."""

    bad: bytes
    good: bytes
    intercept: float
    slope: float

    def scorer(self):
        if not self.bad or not self.good:
            return lambda texts: np.full(len(texts), logistic(np.float64(self.intercept)))
        difference = CompressedDifference(self.bad, self.good)
        return lambda texts: logistic(self.intercept + self.slope * np.array([difference(t) for t in texts], float))


def _dictionary(texts: pd.DataFrame) -> pd.DataFrame:
    pieces = [p for t in texts["text"] for p in _pieces(t)]
    try:
        data = zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to find what they share: take them as they are
        data = b"".join(pieces)[-DICTIONARY:]
    return pd.DataFrame({"label": [texts["label"].iloc[0]], "dictionary": [data]})


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
                per_class: int = PER_CLASS) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class for which ``learn`` holds.

    Most of them make the dictionaries, in one task per class; the others
    calibrate. If a class has no texts, every score is the share of good labels.
    """
    sample = training_sample(docs, labels, label, learn, per_class)
    made = {r["label"]: bytes(r["dictionary"]) for r in
            sample.where("not calibrates").groupBy("label").applyInPandas(_dictionary, "label int, dictionary binary").collect()}
    bad, good = made.get(0, b""), made.get(1, b"")
    if not bad or not good:
        share = sample.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
        share = min(max(0.5 if share is None else share, 0.01), 0.99)
        return QualityModel(b"", b"", float(np.log(share / (1 - share))), 0.0)

    def differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        difference = CompressedDifference(bad, good)
        for batch in batches:
            yield pd.DataFrame({"x": [difference(t) for t in batch["text"]], "label": batch["label"], "weight": batch["weight"]})

    seen = sample.where("calibrates").mapInPandas(differences, "x double, label int, weight double").toPandas()
    scale = 0.01  # a hundredth of a byte per byte is a usual difference
    intercept, slope = fit_logistic(seen["x"].to_numpy()[:, None] / scale, seen["label"].to_numpy(), seen["weight"].to_numpy())
    return QualityModel(bad, good, float(intercept), float(slope / scale))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score``, the chance that the whole text is good, for every row; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = model.scorer()
        for texts in batches:
            yield pd.Series(scores(texts))

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), score(known_text(text)).alias("score"))
