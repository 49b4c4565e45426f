"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, which is what attention within documents costs). A
piece goes to an open sequence that has room in every dimension; among those it
takes the one whose room it fills best, by residual norm or by dot product.
Pieces are packed in blocks, largest first, one task each; a block wastes less
than one sequence, so blocks of thousands of pieces lose next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culprit.llm.tables import known_text, stored
from culprit.llm.tokens import TokenIds

LENGTH = 4096
END = 1
#: Pieces that one task packs.
BLOCK = 8192


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, text: str = "text",
                 doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``length`` into pieces.

    ``tokenizer`` is the path of a tokenizer file on every executor. A
    document's tokens are its text's ids and then ``end``; null counts as
    empty. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    and, if asked for, ``ids``, the piece's ids as little-endian 32-bit integers.
    """
    last = np.asarray([end], "<u4").tobytes()
    names = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(tokenizer)
        for batch in batches:
            row = 0
            for found, counts in ids_of(batch.column("text")):
                data, begin, owners, rows = found.tobytes(), 0, [], []
                for n in counts.tolist():
                    ids = data[begin:begin + 4 * n] + last
                    begin += 4 * n
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at:at + 4 * length]
                        owners.append(row)
                        rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
                    row += 1
                # ids stay in Arrow, which keeps large ones exact beside nulls
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owners)), *(
                        pa.array(values, pa.int32() if name == "piece" else pa.binary() if name == "ids" else pa.int64())
                        for name, values in zip(names, zip(*rows)))], ["doc_id", *names])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_text(text).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: Sequence[int], capacity: Sequence[float], weights: Sequence[float],
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each piece; ``lengths`` must fall.

    ``capacity`` and ``weights`` are of tokens, documents and attention cost.
    Rule ``norm`` picks the sequence with the least weighted room left over,
    ``dot`` the one whose room points most the way of the piece's demand.
    """
    room_for = np.asarray(capacity, float)
    weights = np.asarray(weights, float) / room_for ** 2  # rooms count as shares of the capacity
    lengths = np.asarray(lengths)
    rooms, names, opened = np.empty((64, 3)), np.empty(64, np.int64), 0
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    least = lengths[-1] if len(lengths) else 0
    for i, n in enumerate(lengths):
        need = np.array([n, 1.0, float(n) * n])
        free = rooms[:opened]
        fits = np.flatnonzero((free[:, 0] >= need[0]) & (free[:, 1] >= 1) & (free[:, 2] >= need[2]))
        if len(fits):
            if rule == "norm":
                chosen = fits[np.argmin((free[fits] - need) ** 2 @ weights)]
            else:
                chosen = fits[np.argmax(free[fits] @ (weights * need))]
        else:
            if opened == len(rooms):
                rooms, names = np.concatenate([rooms, rooms]), np.concatenate([names, names])
            chosen, rooms[opened], names[opened] = opened, room_for, made
            opened, made = opened + 1, made + 1
        sequence[i], offset[i] = names[chosen], room_for[0] - rooms[chosen, 0]
        rooms[chosen] -= need
        if rooms[chosen, 0] < least or rooms[chosen, 1] < 1:  # nothing fits any more
            opened -= 1
            rooms[chosen], names[chosen] = rooms[opened], names[opened]
    return sequence, offset


def pack(pieces: DataFrame, length: int = LENGTH, most_documents: int | None = None,
         most_attention: float | None = None, weights: Sequence[float] = (1.0, 1.0, 1.0), rule: str = "norm",
         block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Without the two limits, tokens alone bound a sequence, and the other two
    still weigh in which one a piece joins. A piece whose
    own attention cost is over ``most_attention`` gets a sequence for itself
    that no other piece joins. Offsets of a sequence are gapless from 0.
    """
    capacity = (length, most_documents or length, most_attention or float(length) ** 2)

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, weights, rule)
        block = rows["_block"][0].as_py() << 32
        return rows.drop_columns("_block").append_column("sequence_id", pa.array(block + sequence)).append_column(
            "offset", pa.array(offset))

    blocks = max(1, -(-pieces.count() // block))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
            .groupBy("_block").applyInArrow(pack_block, schema + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = False, **limits) -> DataFrame:
    """Tokenise, cut and pack whole documents; see :func:`token_pieces` and :func:`pack`.

    With ``with_ids`` every piece carries its token ids, from which
    :func:`assemble` makes the sequences.

    Repeated ids and texts are packed once per row. An empty table gives no rows.
    """
    return pack(stored(token_pieces(docs, tokenizer, length, with_ids=with_ids), "token_pieces"), length, **limits)


def assemble(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))
