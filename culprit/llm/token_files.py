"""Token files: a corpus as token ids in few bytes, in document order.

Ids are replaced by their rank in the corpus, the most frequent id first, so
that most take one byte. Numbers are coded in one to four whole bytes; how many
is kept apart, in control bytes of two bits per number. A reader then needs no
loop over numbers: a table gives the four lengths of each control byte, their
running sum tells where every number begins, and a mask cuts it out.

A folder holds ``ranks``, the ids by rank as a Parquet table, and ``documents``,
files in ascending order of document id. Each document there is a header (see
HEADER), its control bytes, its numbers' bytes and a line feed. Files go out and
come back through Spark's own writers and readers, so the folder may lie in any
store that Spark knows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from culprit.llm.tables import known_text, stored
from culprit.llm.tokens import TokenIds, stretches

#: Document id (0 where it is null), whether there is one, number of ids, and bytes that these take.
HEADER = "<q?QQ"
#: Ids of a file, about; a reader holds one file at a time.
FILE_IDS = 2 ** 24
#: Ids that are coded or decoded at once, unless one document has more.
AT_ONCE = 2 ** 20

#: The lengths of the four numbers of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1
#: Of four bytes read from where a number begins, those that belong to it, by its length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode(numbers: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, bytes, np.ndarray]:
    """Code several lists of numbers (below 2^32) that lie one after another.

    Returns all control bytes, how many of them each list has, all numbers'
    bytes, and how many each list has.
    """
    numbers = np.ascontiguousarray(numbers, "<u4")
    size = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    controls = -(-counts // 4)
    codes = np.zeros(4 * controls.sum(), np.uint8)
    codes[stretches(4 * (np.cumsum(controls) - controls), counts)] = size - 1
    before = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    ends = np.cumsum(counts)
    return ((codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), controls,
            data.tobytes(), before[ends] - before[ends - counts])


def decode(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """The numbers of several lists, from their control bytes and their numbers' bytes."""
    controls = -(-counts // 4)
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[stretches(4 * (np.cumsum(controls) - controls), counts)]
    begins = np.cumsum(sizes, dtype=np.int64) - sizes
    four = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))  # the four bytes from every place on
    return four[begins] & MASKS[sizes]


def _tokenised(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``doc_id``, ``n`` and ``ids``, in the fewest bytes that hold every id of the tokenizer."""
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(tokenizer)
        kind = np.min_scalar_type(max(ids_of.size - 1, end))
        for batch in batches:
            row = 0
            for ids, counts in ids_of(batch.column("text")):
                data, last, at = ids.astype(kind), np.array([end], kind).tobytes(), np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(counts)), pa.array(counts + 1),
                    pa.array([data[b - n:b].tobytes() + last for b, n in zip(at.tolist(), counts.tolist())], pa.binary())],
                    ["doc_id", "n", "ids"])
                row += len(counts)

    return docs.mapInArrow(tokenise, "doc_id long, n long, ids binary")


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, all their token ids, and how many each has, for some tokenised documents after another."""
    for batch in batches:
        at, ends = 0, np.cumsum(batch.column("n").to_numpy())
        while at < len(batch):
            past = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, "right")))
            some, at = batch.slice(at, past - at), past
            counts, data = some.column("n").to_numpy(), b"".join(some.column("ids").to_pylist())
            yield some.column("doc_id").to_pylist(), np.frombuffer(data, f"<u{len(data) // counts.sum()}"), counts


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for _, ids, _ in _ids(batches):
        more = np.bincount(ids, minlength=len(seen))
        more[:len(seen)] += seen
        seen = more
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"id": found, "times": seen[found]})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 1, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write all documents' token ids to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file on every executor. A
    document's ids are those of its whole text and then ``end``; null counts as
    empty. Documents without an id come first. Repeated ids keep all their
    documents, in an order that depends on their tokens alone.
    """
    whole = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_text(text).alias("text"))
    rows = stored(_tokenised(whole, tokenizer, end), "tokenised")
    # one row per id of the tokenizer's vocabulary, whatever the size of the corpus
    by_rank = [r["id"] for r in rows.mapInArrow(_frequencies, "id long, times long").groupBy("id")
               .agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "id").collect()]
    docs.sparkSession.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, counts in _ids(batches):
            control, controls, data, sizes = encode(rank_of[ids], counts)
            out, c, d = [], 0, 0
            for key, n, more, size in zip(keys, counts.tolist(), controls.tolist(), sizes.tolist()):
                out.append(struct.pack(HEADER, key or 0, key is not None, n, size) + control[c:c + more] + data[d:d + size])
                c, d = c + more, d + size
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    files = max(1, -(-(rows.agg(F.sum("n")).first()[0] or 0) // FILE_IDS))
    (rows.withColumn("_key", F.xxhash64("ids")).repartitionByRange(files, "doc_id", "_key").sortWithinPartitions("doc_id", "_key")
     .mapInArrow(code, "record binary").select(F.col("record").cast("string").alias("value")).write.text(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document of the token files in ``path``: ``doc_id``, ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers; ``file`` and ``before``, the ids before it in its file."""
    by_rank = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    id_of = np.array([r["id"] for r in by_rank], "<u4")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                content, at, before = content.as_buffer().to_pybytes(), 0, 0
                while at < len(content):
                    keys, counts, control, data, held = [], [], [], [], 0
                    while at < len(content) and held < AT_ONCE:
                        key, known, n, size = struct.unpack_from(HEADER, content, at)
                        at += struct.calcsize(HEADER)
                        control.append(content[at:at - (-n // 4)])
                        at -= -n // 4
                        data.append(content[at:at + size])
                        at, held = at + size + 1, held + n
                        keys.append(key if known else None)
                        counts.append(n)
                    ids = id_of[decode(b"".join(control), b"".join(data), np.array(counts))].tobytes()
                    ends = np.cumsum(counts)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array([name] * len(keys)),
                        pa.array(before + ends - counts),
                        pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), counts)], pa.binary())],
                        ["doc_id", "n_tokens", "file", "before", "ids"])
                    before += held

    return spark.read.format("binaryFile").load(f"{path}/documents").select("path", "content").mapInArrow(
        parse, "doc_id long, n_tokens long, file string, before long, ids binary")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every document of the token files lies: ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens``, and ``ids_crc32``, the checksum of its ids as they are read back."""
    rows = stored(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_index")
    # one row per file; files are numbered in the order of their documents
    number = F.regexp_extract("file", r"part-([0-9]+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("_ids")).select(
        "file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_first"))
    return rows.join(files, "file").select("doc_id", (F.col("_first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
