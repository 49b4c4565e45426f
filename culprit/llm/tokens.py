"""Token ids of whole texts under a tokenizer file, at the cost of its distinct words.

Calling the tokenizer for every word of a large corpus is the slowest step of
packing. Where no token spans white space, a text's ids are those of its runs of
other characters, one after another. A batch of texts is cut into runs at once,
each distinct run is looked up, and numpy puts the ids together. Workers remember
the runs they have seen. A new run made of plain Latin letters and trailing signs
is known by its lower-case letters and its signs, which recur far more often.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Runs, and parts of runs, that a worker remembers; beyond that it starts afresh with those of the last batch.
REMEMBERED = 500_000
#: Bytes of text that are worked on at once.
AT_ONCE = 2 ** 21

_LETTERS_THEN_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")
_GAP = re.compile(rb"[ \t\n\x0b\x0c\r]")


def _steps(part: dict | None, name: str) -> list[dict]:
    return part.get(name, [part]) if part else []


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i]``, ``starts[i] + 1``, ... of every stretch, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class TokenIds:
    """Ids as little-endian unsigned 32-bit integers.

    Names of special tokens in a text give those tokens, as the tokenizer has it.
    """

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        spec = json.loads(self._whole.to_str())
        self.size = self._whole.get_vocab_size()
        # The short cuts need a tokenizer that ignores case, drops all that its word pattern leaves out, and marks words' ends.
        splits, end = _steps(spec["pre_tokenizer"], "pretokenizers"), spec["model"].get("end_of_word_suffix")
        self._by_run = bool(
            end and any(x["type"] == "Lowercase" for x in _steps(spec["normalizer"], "normalizers"))
            and [x["type"] for x in splits] == ["Split", "ByteLevel"] and splits[0]["behavior"] == "Removed"
            and splits[0]["invert"] and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]
            and not any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in spec["added_tokens"]))
        if self._by_run:
            # a lower-case word needs no normalising and no pattern, only its letters as the model spells them
            spelt = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self._spelling = {ord(c): spelt(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
            self._model = self._whole.model
            self._runs: dict[bytes, bytes] = {}
            self._parts: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _of_part(self, part: str, is_word: bool) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= REMEMBERED:
                self._parts = {"": b""}
            if is_word:
                found = [t.id for t in self._model.tokenize(part if part.isascii() else part.translate(self._spelling))]
                ids = struct.pack(f"<{len(found)}I", *found)
            else:
                ids = self._encode(part)
            self._parts[part] = ids
        return ids

    def _of_runs(self, runs: list[bytes]) -> list[bytes]:
        """The ids of distinct runs."""
        found = list(map(self._runs.get, runs))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i in new:
            text = runs[i].decode("utf-8", "replace")
            parts = _LETTERS_THEN_SIGNS.fullmatch(text)
            found[i] = self._of_part(parts[1].lower(), True) + self._of_part(parts[2], False) if parts else self._encode(text)
        if len(self._runs) + len(new) > REMEMBERED:
            self._runs = dict(zip(runs, found))
        else:
            self._runs.update((runs[i], found[i]) for i in new)
        return found

    def _together(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_run:
            parts = [self._encode((t or b"").decode("utf-8", "replace")) for t in texts.cast(pa.large_binary()).to_pylist()]
            return np.frombuffer(b"".join(parts), "<u4"), np.array([len(p) // 4 for p in parts], np.int64)
        # cut at ASCII white space only, which is white space to every tokenizer
        runs = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = runs.flatten().dictionary_encode()
        known = self._of_runs(_values(coded.dictionary))
        sizes = np.array([len(k) // 4 for k in known], np.int64)
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ids = np.frombuffer(b"".join(known), "<u4")[stretches((np.cumsum(sizes) - sizes)[which], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[runs.offsets.to_numpy() - runs.offsets[0].as_py()])

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts after another: all their ids, and the number of ids of each text. Null counts as empty."""
        texts = texts.cast(pa.large_string())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        at = 0
        while at < len(texts):
            end = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:at + AT_ONCE]), AT_ONCE, "right")))
            if sizes[at] > AT_ONCE and self._by_run:
                parts = [self._together(pa.array([part], pa.large_binary()).cast(pa.large_string(), safe=False))[0]
                         for part in _cut(texts[at].as_buffer().to_pybytes())]
                ids = np.concatenate(parts)
                yield ids, np.array([len(ids)])
            else:
                yield self._together(texts[at:end])
            at = end


def _values(strings: pa.LargeStringArray) -> list[bytes]:
    _, offsets, data = strings.buffers()
    data, ends = data.to_pybytes() if data else b"", np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1].tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _cut(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end at white space."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + AT_ONCE)
        end = gap.end() if gap else len(text)
        yield text[at:end]
        at = end
