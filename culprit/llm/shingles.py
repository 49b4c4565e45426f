"""Word shingles of a text as sets of 64-bit hashes.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. A text's set holds its
distinct runs of five words; a shorter text is one shingle as a whole, and a
text without words (or null) has the empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5

# an odd 64-bit multiplier (the golden ratio's fraction); its powers weigh a run's words by place
_STEP = 0x9E3779B97F4A7C15


def _scramble(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes (uint64) of the text's shingles."""
    # bytes.lower() and bytes.split() know ASCII only, which is the definition above
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs += hashes[i:len(words) - width + 1 + i] * np.uint64(pow(_STEP, i + 1, 2 ** 64))
    return np.unique(_scramble(runs))


def set_id(hashes: np.ndarray) -> bytes:
    """128-bit identity of a set: equal sets, and only they, share it."""
    return xxhash.xxh3_128_digest(hashes.tobytes())
