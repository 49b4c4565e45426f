"""Plain-text sources and sinks: line files in and out, the legacy job's
output lines, and the rendered text form of candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.functions.tokens import strip_cr
from culprit.operators.splits import with_position

# White space of the legacy output: runs of spaces, tabs, CR and LF.
_TOKEN = r"[^ \t\r\n]+"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the files under ``path``, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines under ``path`` with ``row_id``, a line's place among all
    lines in byte order. Equal lines can't be told apart, so any reading of the
    same files, however they are split, gives the same rows. A line that is
    repeated very often is still spread over partitions."""
    lines = read_lines(spark, path).withColumn("_copy", F.monotonically_increasing_id())
    return with_position(lines, ["line", "_copy"], "row_id").drop("_copy")


def writable(line) -> "F.Column":
    """A text line can hold neither a carriage return nor a line feed."""
    return ~(F.instr(line, "\r") > 0) & ~(F.instr(line, "\n") > 0)


def write_lines(lines: DataFrame, path: str, rejected_path: str | None = None,
                compression: str = "none") -> DataFrame:
    """Write ``line`` as text files under ``path``; rows whose line cannot be
    a text line go to ``rejected_path`` (Parquet) when given. Returns the
    rejected rows."""
    ok = lines.where(F.col("line").isNotNull() & writable(F.col("line")))
    ok.select("line").write.mode("overwrite").text(path, compression=compression)
    bad = lines.where(F.col("line").isNotNull() & ~writable(F.col("line")))
    if rejected_path is not None:
        bad.withColumn("reason", F.lit("line_break")).write.mode("overwrite").parquet(rejected_path)
    return bad


def expected_tokens(line) -> "F.Column":
    return F.regexp_extract_all(line, F.lit(_TOKEN), 0)


def parse_expected(expected: DataFrame) -> DataFrame:
    """Every legacy output row with ``prefix, item_a, item_b`` when it parses
    and the ``reason`` it does not otherwise."""
    t = expected_tokens(F.col("line"))
    second = F.get(t, 1)
    reason = (F.when(F.col("line").isNull(), "null")
              .when(F.size(t) == 0, "empty")
              .when(F.size(t) == 1, "no_pair")
              .when(F.instr(second, ",") == 0, "pair_without_comma"))
    return expected.select(
        "out_id", "line", reason.alias("reason"),
        F.get(t, 0).alias("prefix"),
        F.substring_index(second, ",", 1).alias("item_a"),
        F.get(F.split(second, ",", -1), 1).alias("item_b"))


def scan_expected(expected: DataFrame) -> DataFrame:
    """Expected candidates parsed from the legacy output; repeats kept."""
    return (parse_expected(expected).where(F.col("reason").isNull())
            .select("out_id", "prefix", "item_a", "item_b"))


def expected_parse_errors(expected: DataFrame) -> DataFrame:
    return (parse_expected(expected).where(F.col("reason").isNotNull())
            .select("out_id", "line", "reason"))


def clean_text(lines: DataFrame) -> DataFrame:
    """Non-null lines with one trailing carriage return removed."""
    return lines.select(strip_cr("line").alias("line")).where(F.col("line").isNotNull())
