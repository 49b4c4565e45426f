"""WARC archives: writing captures, reading records back, and assembling the
records of one transaction into one nested row.

Each capture is written as three records: the response (or a revisit, when an
equal payload is already kept), the request, and metadata with the page's id.
Request and metadata name the response's record in WARC-Concurrent-To. Files go
out and come back through Spark's own writers and readers, so they may lie in
any store that Spark knows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.llm.tables import known_text, stored

#: Payloads shorter than this are always written out.
LEAST_REVISITED = 100

_END = "\r\n\r\n"
_RECORDS = ("record_id string, transaction string, type string, uri string, fields string, "
            "payload_bytes long, payload_digest string, payload binary")


def _record(kind: Column | str, record_id: Column, block: Column, *headers: Column) -> Column:
    """A record without its end, which the text writer adds as its line separator."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit(_END), block)


def write_archive(pages: DataFrame, path: str, html: str = "html", url: str = "url", page_id: str = "page_id") -> None:
    """Write every page to gzipped WARC files in the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal
    payloads of at least LEAST_REVISITED bytes, the one with the smallest
    page_id is the response and the others revisit it, without the payload.
    Rows that repeat that page_id are responses as well.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), known_text(html).alias("payload"),
                        F.regexp_replace(known_text(url), r"[\x00-\x20]", "").alias("url")) \
        .withColumn("digest", F.sha2("payload", 256))
    kept = stored(rows.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("digest")
                  .agg(F.min("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1"), "repeated_payloads")
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    uri = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    profile = F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END), F.when(revisit, "").otherwise(F.col("payload")))
    asked = F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + _END))
    known = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    beside = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("id"), F.lit(">"))
    named = (rows.join(kept.drop("copies"), "digest", "left")
             .withColumn("id", F.expr("uuid()")).withColumn("request", F.expr("uuid()")).withColumn("metadata", F.expr("uuid()")))
    records = F.array(
        _record(F.when(revisit, "revisit").otherwise("response"), F.col("id"), http, uri, digest, profile,
                F.lit("Content-Type: application/http; msgtype=response")),
        _record("request", F.col("request"), asked, uri, beside, F.lit("Content-Type: application/http; msgtype=request")),
        _record("metadata", F.col("metadata"), known, uri, beside, F.lit("Content-Type: application/warc-fields")))
    (named.select(F.explode(records).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next empty one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_records(stream: io.BufferedIOBase, with_payload: bool = True) -> Iterator[tuple]:
    """The records of an archive one by one, each cut by its stated length, as rows of ``read_records``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record begins with {line[:60]!r}")
            continue
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        kind, record_id = head["warc-type"], head["warc-record-id"]
        length = digest = fields = payload = None
        if kind in ("response", "revisit"):
            http = io.BytesIO(block)
            http.readline()
            sent = _headers(http)
            payload = http.read()
            if kind == "response":
                length, digest = len(payload), hashlib.sha256(payload).hexdigest()
            else:
                length, digest = int(sent["content-length"]), head["warc-payload-digest"].rpartition(":")[2]
        elif kind == "metadata":
            fields = block.decode("utf-8", "replace")
        yield (record_id, head.get("warc-concurrent-to", record_id), kind, head.get("warc-target-uri"), fields,
               length, digest, payload if with_payload else None)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row per record of the WARC files in ``path``, gzipped or not.

    A file's stored bytes are held in memory, its records pass one by one.
    """
    columns = [part.split()[0] for part in _RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                stream = io.BytesIO(content)
                rows, held = [], 0
                for row in parse_records(gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream, with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held > 2 ** 24:
                        yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture``, and the structs ``response``, ``request`` and ``metadata``.

    Records belong together through WARC-Concurrent-To. A missing one is null;
    of several of a kind, the one with the smallest record id counts.
    """
    def of(kinds: list[str], *columns: str) -> Column:
        return F.min(F.when(F.col("type").isin(kinds), F.struct("record_id", "uri", *columns)))

    return records.groupBy(F.col("transaction").alias("capture")).agg(
        of(["response", "revisit"], "type", "payload_bytes", "payload_digest", "payload").alias("response"),
        of(["request"]).alias("request"), of(["metadata"], "fields").alias("metadata"))


def page_captures(captures: DataFrame) -> DataFrame:
    """What each page's capture holds: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, and for a revisit ``refers_to``, the page whose response has its payload."""
    pages = captures.select(F.regexp_extract("metadata.fields", r"page-id: (-?[0-9]+)", 1).alias("page"), "response.*") \
        .select(F.when(F.col("page") != "", F.col("page").cast("long")).alias("page_id"), "payload_bytes", "payload_digest",
                F.col("type").alias("record_type"))
    kept = pages.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("_digest")) \
        .agg(F.min("page_id").alias("_page"))
    revisit = F.col("record_type") == "revisit"
    return pages.join(kept, revisit & (F.col("payload_digest") == F.col("_digest")), "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("_page").alias("refers_to"))
