"""The operators over whole tables: each job takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.llm import graph_search, mixing, near_texts, near_vectors, packing, pii, quality, sharding, token_files, toxicity, warc
from culprit.llm.tables import stored
from culprit.runtime import run_folder
from culprit.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return graph_search.search(graph_search.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def group_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with the group of same-label near duplicates they belong to."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards of near equal bytes, equal texts together."""
    docs = _table(spark, tables_dir, "documents")
    return sharding.shard_documents(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the group of near duplicates they belong to."""
    return near_texts.near_duplicates(_table(spark, tables_dir, "documents")).drop("text_key")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token pieces in sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and where each of them lies as read back from there."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.document_index(spark, path)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    path = run_folder(spark, "archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, with_payload=False))
    return warc.page_captures(stored(captures, "captures"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources."""
    docs = _table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "document_sizes")
    return mixing.mix_sources(sized, F.col("size")).select(
        "document.doc_id", "size", "source_size", "target", "taken")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data and credentials in all documents."""
    docs = _table(spark, tables_dir, "documents")
    return pii.find_personal_data(docs, pii.fit_secrets(docs))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the ids is held out from learning."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels, learn=~_held_out(4, 2))
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the ids is held out from learning."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels, learn=~_held_out(5, 0))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
