"""Column expressions for itemset lines, tokens and content hashes.

Every function returns a built-in Spark ``Column`` so that the work stays in
whole-stage generated JVM code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token that marks a faulty record when it replaces a real token.
FAULT_TOKEN = "entryNumA"
# Token whose presence in a prefix marks an output for the marker test.
WATCH_TOKEN = "entryNum32763205811"
# Planted bug: a pair whose second item is TRIGGER_TOKEN gets REPLACEMENT_TOKEN.
TRIGGER_TOKEN = "entryNum68523287000"
REPLACEMENT_TOKEN = "entryNum0"
# Well-shaped tokens: the word entryNum and ASCII digits, or the fault token.
TOKEN_SHAPE = r"^entryNum[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return; nulls stay null."""
    c = col(c)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def is_record(line: str | Column) -> Column:
    """True when a line can be cut into prefix and item (holds a comma)."""
    line = col(line)
    return line.isNotNull() & (F.instr(line, ",") > 0)


def item_of(line: str | Column) -> Column:
    """Text after the last comma."""
    return F.substring_index(col(line), ",", -1)


def prefix_of(line: str | Column) -> Column:
    """Text before the last comma."""
    line = col(line)
    return F.left(line, F.length(line) - F.length(item_of(line)) - 1)


def tokens(text: str | Column) -> Column:
    """Split on every comma; empty pieces are kept."""
    return F.split(col(text), ",", -1)


def has_token(text: str | Column, token: str) -> Column:
    """True when a comma-separated piece of ``text`` equals ``token`` exactly."""
    return F.array_contains(tokens(text), F.lit(token))


def count_token(text: str | Column, token: str) -> Column:
    return F.size(F.filter(tokens(text), lambda t: t == F.lit(token)))


def md5_id(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by commas."""
    return F.md5(F.concat_ws(",", *[col(p) for p in parts]))


def u32(text: str | Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as an unsigned number."""
    return F.conv(F.substring(F.md5(col(text)), 1, 8), 16, 10).cast("bigint")


def salted_u32(salt: str, key: str | Column) -> Column:
    """``u32(salt + ':' + key)`` with ``key`` in decimal text."""
    return u32(F.concat(F.lit(salt + ":"), col(key).cast("string")))
