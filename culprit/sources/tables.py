"""Readers for the project's Parquet tables, each with a declared schema.

Declaring the schema keeps a job from depending on footer inference, and the
column list lets Catalyst prune every column a query does not use down to the
Parquet scan (``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEMSET_LINES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("tag", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EXPECTED_LINES = T.StructType([
    T.StructField("out_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEARCH_TRIALS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("parent_case_id", T.LongType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("chunks", T.IntegerType()),
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("case_rows", T.LongType()),
    T.StructField("trial_rows", T.LongType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("elapsed_us", T.LongType()),
    T.StructField("host", T.StringType()),
])

DEBUG_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("input_glob", T.StringType()),
    T.StructField("tag_filter", T.LongType()),
    T.StructField("fault_token", T.StringType()),
    T.StructField("watch_token", T.StringType()),
    T.StructField("trigger_token", T.StringType()),
    T.StructField("replacement_token", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("min_size", T.IntegerType()),
    T.StructField("split_kind", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("seed", T.LongType()),
    T.StructField("by_prefix", T.BooleanType()),
    T.StructField("max_tests", T.LongType()),
])

SCHEMAS = {
    "itemset_lines": ITEMSET_LINES,
    "expected_lines": EXPECTED_LINES,
    "search_trials": SEARCH_TRIALS,
    "debug_requests": DEBUG_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def itemset_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "itemset_lines")


def expected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expected_lines")


def search_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_trials")


def debug_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "debug_requests")
