"""Dense positions and the splitters that cut a row set into chunks.

``with_position`` numbers rows 0..N-1 in key order without a global window:
the rows are written sorted, and each file's count gives the next file its
offset. No task ever holds more than its range of keys.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from fractions import Fraction
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culprit.functions.tokens import salted_u32
from culprit.runtime import run_folder


def with_position(df: DataFrame, order: Sequence[str] = ("row_id",), name: str = "pos") -> DataFrame:
    """Add ``pos``: the number of rows before this one in ``order``, which must
    be a unique key. The sorted rows are written once, under the session's
    checkpoint folder, and numbered from what was written, so all uses of the
    result agree."""
    return _numbered(df, order, run_folder(df.sparkSession, "positions"), name)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division of 64-bit values (SQL ``div``)."""
    return F.call_function("div", a.cast("long"), _lit(b).cast("long"))


def equal_chunk(pos: Column, n: Column | int, size: Column | int) -> Column:
    """``floor(pos * n / size)`` in 64-bit integers."""
    return idiv(pos.cast("long") * _lit(n).cast("long"), size).cast("int")


def cumulative_bounds(weights: Sequence[float]) -> tuple[list[int], int]:
    """Integer cumulative bounds ``B`` and total for weights: the weights are
    read as decimal fractions and scaled by their common denominator."""
    # Read each weight by its shortest decimal form (0.1 is 1/10), which keeps
    # the integer bounds small enough for 64-bit products with positions.
    fr = [Fraction(repr(float(w))) for w in weights]
    if not fr or any(w < 0 for w in fr) or sum(fr) == 0:
        raise ValueError("weights must be non-negative with a positive sum")
    den = 1
    for w in fr:
        den = den * w.denominator // gcd(den, w.denominator)
    ints = [int(w * den) for w in fr]
    bounds = [0]
    for w in ints:
        bounds.append(bounds[-1] + w)
    return bounds, bounds[-1]


def weighted_chunk(pos: Column, size: Column | int, weights: Sequence[float]) -> Column:
    """Chunk ``i`` holds ``B[i] * N <= pos * total < B[i+1] * N``: the number
    of inner bounds at or below the row's scaled position."""
    bounds, total = cumulative_bounds(weights)
    scaled = pos.cast("long") * F.lit(total).cast("long")
    n = _lit(size).cast("long")
    inner = bounds[1:-1]
    if not inner:
        return F.lit(0)
    return sum((F.lit(b).cast("long") * n <= scaled).cast("int") for b in inner)


def random_chunk(key: Column | str, n: Column | int, salt: str) -> Column:
    """``u(salt:key) mod n``: reproducible and independent of partitioning."""
    return F.pmod(salted_u32(salt, key), _lit(n).cast("long")).cast("int")


def round_robin_chunk(pos: Column, n: Column | int) -> Column:
    return F.pmod(pos.cast("long"), _lit(n).cast("long")).cast("int")


def split_equal(positioned: DataFrame, n: int, size: int) -> DataFrame:
    return positioned.withColumn("chunk", equal_chunk(F.col("pos"), n, size))


def split_weighted(positioned: DataFrame, weights: Sequence[float], size: int) -> DataFrame:
    return positioned.withColumn("chunk", weighted_chunk(F.col("pos"), size, weights))


def split_random(df: DataFrame, n: int, salt: str) -> DataFrame:
    return df.withColumn("chunk", random_chunk("row_id", n, salt))


def chunk_complement(chunked: DataFrame, omit: int) -> DataFrame:
    """Every row but those of chunk ``omit``."""
    return chunked.where(F.col("chunk") != F.lit(omit))


def _part_number(file: str) -> tuple[int, str]:
    """Sorts output files as the writer numbered them; beyond 100,000 files names alone don't."""
    return int(re.match(r"part-([0-9]+)", file)[1]), file


def _numbered(df: DataFrame, order: Sequence[str], path: str, name: str) -> DataFrame:
    """Write ``df`` sorted by ``order`` to ``path`` and read it with positions.
    Each output file holds one run of keys; a row's position is its file's
    offset (from per-file counts, one row per file) plus its index in the file."""
    spark = df.sparkSession
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    s = spark.read.schema(df.schema).parquet(path)
    counts = s.groupBy(F.col("_metadata.file_name")).count().collect()
    offsets, acc = [], 0
    for f, c in sorted(((r[0], r[1]) for r in counts), key=lambda fc: _part_number(fc[0])):
        offsets.append((f, acc))
        acc += c
    off = spark.createDataFrame(offsets, "_f string, _off long")
    return (s.withColumn("_f", F.col("_metadata.file_name"))
            .withColumn("_ri", F.col("_metadata.row_index"))
            .join(F.broadcast(off), "_f")
            .withColumn(name, (F.col("_off") + F.col("_ri")).cast("bigint"))
            .drop("_f", "_ri", "_off"))


def write_positioned(df: DataFrame, order: Sequence[str], path: str,
                     name: str = "pos") -> DataFrame:
    """Write ``df`` sorted by ``order`` with a dense position column and read
    it back. The stored positions let Parquet skip row groups by position."""
    out = _numbered(df, order, f"{path}/sorted", name)
    out.sortWithinPartitions(name).write.mode("overwrite").parquet(f"{path}/rows")
    return df.sparkSession.read.parquet(f"{path}/rows")
