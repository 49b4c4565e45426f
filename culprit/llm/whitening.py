"""Whitening of vectors by Chebyshev-filtered subspace iteration.

Whitened vectors have no correlations and unit variance along the directions in
which the vectors vary most. The covariance matrix V is never formed: what the
search needs is V Q for a few columns Q at a time, and that is one pass over the
centred vectors X, summing X'(X Q). A Chebyshev polynomial in V, built up pass by
pass, damps every direction outside the wanted ones; then the columns are made
orthogonal again (QR) and turned to the best directions that they span
(Rayleigh-Ritz). This is repeated until V q = e q holds to the last digits.

The driver holds a few columns as long as a vector, whatever the number of
vectors. Tasks return sums only, which are added up before they reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culprit.llm.tables import stored

#: Vectors in a stored block.
BLOCK = 4096
#: Columns that are searched per component wanted; the spare ones speed up the search and would turn to a missed direction.
SPARE = 2
#: Largest degree of the polynomial between two orthogonalisations.
DEGREE = 12
#: Up to this factor, one direction may be amplified above another before digits of the weaker one are lost.
AMPLIFIED = 1e6
#: Length of V q - e q, in parts of the largest eigenvalue, at which a component counts as exact.
EXACT = 1e-14
#: Orthogonalisations after which the search gives up, with an error.
ROUNDS = 200


def finite(vector: Column) -> Column:
    """True for a vector whose components are all there and finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != F.lit(float("inf")))), F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their ``sums`` per dimension (exact ones for whole numbers); unit ``components``
    as columns with their variances ``eigenvalues``, largest first; ``trace``, the variance in all directions.

    ``residual`` is the largest |V q - e q| in parts of the largest eigenvalue. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors, as computed from them, and the identity.
    """

    n: int
    sums: tuple
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    residual: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], float)

    def whitened(self, vector: Column) -> Column:
        """The whitened vector; null for one that is null, not finite, or of another length."""
        mean, project = self.mean, self.components / np.sqrt(self.eigenvalues)

        @F.pandas_udf("array<double>")
        def whiten(vectors: pd.Series) -> pd.Series:
            known = vectors.dropna()
            rows = (np.array(known.to_list(), float).reshape(-1, len(mean)) - mean) @ project
            found = dict(zip(known.index, rows))
            return pd.Series([found.get(i) for i in vectors.index], dtype=object)

        return whiten(F.when(finite(vector) & (F.size(vector) == len(mean)), vector))


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of an array of numbers over all batches of the table; each task returns one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    rows = table.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def _centred_blocks(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    """The vectors less their mean, as matrices of up to BLOCK rows, so that each pass reads plain memory."""
    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                yield pa.RecordBatch.from_pydict({"block": [(_rows(batch.column("x").slice(at, BLOCK)) - mean).tobytes()]})

    return stored(vectors.mapInArrow(centre, "block binary"), "centred_vectors")


def _over_blocks(blocks: DataFrame, dimension: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    return _summed(blocks, lambda batch: sum(
        part(np.frombuffer(b.as_buffer(), float).reshape(-1, dimension)).ravel() for b in batch.column("block")))


def principal_components(apply: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int,
                         seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``wanted`` largest eigenvalues of a positive semi-definite matrix, their unit vectors, and the largest residual.

    ``apply`` multiplies the matrix with some columns. The result is exact when
    no residual exceeds EXACT, or when rounding keeps all below its square root
    from falling any further.
    """
    columns = min(dimension, SPARE * wanted)
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, columns)))
    best = np.inf
    for _ in range(ROUNDS):
        product = apply(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        if values[0] <= 0:
            return values[:wanted], q[:, :wanted], 0.0
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max() / values[0]
        if residual <= EXACT or columns == dimension or (residual < EXACT ** 0.5 and residual > best / 2):
            return values[:wanted], q[:, :wanted], float(residual)
        best = min(best, residual)
        # damp what lies between 0 and the smallest value found; grow the rest alike, by the value at the largest
        half = max(values[-1], values[0] * 1e-12) / 2
        reach = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1))
        degree = int(np.clip(np.log(AMPLIFIED) / max(reach[0] - reach[1], 1e-9), 1, DEGREE))
        scale = first = half / (values[0] - half)
        before, now = q, (product - half * q) * (scale / half)
        for _ in range(degree - 1):
            after = 1 / (2 / first - scale)
            before, now = now, 2 * (apply(now) - half * now) * (after / half) - scale * after * before
            scale = after
        q, _ = np.linalg.qr(now)
    raise RuntimeError(f"no exact components after {ROUNDS} rounds; the largest residual is {residual:.1e}")


def fit_whitening(vectors: DataFrame, components: int = 16, vector: str = "embedding") -> Whitening | None:
    """Find the directions of most variance among the distinct vectors of a table.

    Null vectors and those with null or infinite components or NaN take no part,
    and neither do vectors of another length than most. There are fewer
    components if the vectors vary in fewer directions; None if no vector is left.
    """
    kind = vectors.schema[vector].dataType.elementType
    whole = "long" if isinstance(kind, T.IntegralType) else "double"
    x = F.col(vector).cast(f"array<{whole}>")
    rows = stored(vectors.select(x.alias("x")).where(finite(F.col("x"))).distinct(), "distinct_vectors")
    usual = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return None
    n, dimension = usual["count"], usual["d"]
    rows = rows.where(F.size("x") == dimension)
    sums = tuple(_summed(rows, lambda batch: _rows(batch.column("x")).sum(axis=0), whole).tolist())
    mean = np.array([s / n for s in sums], float)
    blocks = _centred_blocks(rows, mean)
    trace = float(_over_blocks(blocks, dimension, lambda m: np.array([np.einsum("ij,ij->", m, m)]))[0]) / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        return _over_blocks(blocks, dimension, lambda m: m.T @ (m @ q)).reshape(q.shape) / n

    values, vectors_, residual = principal_components(covariance_times, dimension, min(components, dimension))
    vary = values > max(values[0], 0) * dimension * np.finfo(float).eps
    values, vectors_ = values[vary], vectors_[:, vary]
    error = 0.0
    if len(values):
        project, k = vectors_ / np.sqrt(values), len(values)
        # the last row sums the whitened vectors, whose mean is not quite zero
        moments = _over_blocks(blocks, dimension, lambda m: np.column_stack([m @ project, np.ones(len(m))]).T @ (m @ project)).reshape(-1, k) / n
        error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())
    return Whitening(n, sums, vectors_, values, trace, residual, error)
