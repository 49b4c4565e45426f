"""Personal data in texts: spans of fixed patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow patterns
and are always reported. Access tokens and other credentials have no single
pattern, so three labelers vote on each candidate: its shape, a gazetteer of
words before it, and its context. Expectation-maximisation over the votes of all
documents estimates how reliable each labeler is, and a classifier trained on
the resulting chances decides about each span.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culprit.llm.labelled import fit_logistic, logistic
from culprit.llm.tables import known_text

KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number's match begins at the first digit of a run; possessive parts keep the scan linear.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: A credential is one run of these characters with a digit and a letter in it.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}")
_SHAPE = re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:sk|pk|gh[pousr]|xox[abp])[_-][A-Za-z0-9_-]{16,})")
_NAMES_SECRET = re.compile(r"(?i)token|secret|passw|pwd|credential|bearer|authorization|(?:api|access|private)[ _-]?key")
_NAMES_OTHER = re.compile(r"(?i)sha-?\d*|md5|digest|checksum|commit|revision|etag|https?:|www\.")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_IN_PATH = re.compile(r"[/.\\?&#]$")
#: A value given right after a word that names a secret is a possible credential whatever its length and signs,
#: unless it is letters alone, which prose has in that place too. The word and its quote lie within NEAR characters.
_GIVEN = re.compile(r"""[=:]\s*+["']?([^\s"']++)""")
_NAMED_RIGHT_BEFORE = re.compile(rf"""(?:{_NAMES_SECRET.pattern[4:]})(?:ord|wd|_?[0-9]+)?["']?\s*$""", re.IGNORECASE)
NEAR = 64
YES, NO, SILENT = 1, 0, 2


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of the fixed patterns: kind, start and end in code points, by kind and then start.

    Per kind, matches are leftmost and don't overlap; one that fails its check
    (parts of an IP address, length and check digit of a card, digits of a
    phone number) is dropped with all its characters.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, int, int], tuple[int, ...]]]:
    """Possible credentials: start, end, the three labelers' votes, and the classifier's features."""
    done = []
    for m in _CANDIDATE.finditer(text):
        run = m[0]
        digits = len(_DIGIT.findall(run))
        if not digits or digits == len(run) or not any(map(str.isalpha, run)):
            continue
        before = text[max(0, m.start() - 24):m.start()]
        shape = YES if _SHAPE.fullmatch(run) else NO if digits < 3 else SILENT
        named = YES if _NAMES_SECRET.search(before) else NO if _NAMES_OTHER.search(before) else SILENT
        context = YES if _ASSIGNED.search(before) else NO if _IN_PATH.search(before) else SILENT
        done.append((m.start(), m.end(), (shape, named, context), _features(run, digits, named, context)))
    runs = len(done)
    at = 0
    for m in _GIVEN.finditer(text):
        run = m[1].rstrip(".,;)")
        if not run or run.isalpha() or not _NAMED_RIGHT_BEFORE.search(text, max(0, m.start() - NEAR), m.start()):
            continue
        start, end = m.start(1), m.start(1) + len(run)
        while at < runs and done[at][1] <= start:
            at += 1
        if at < runs and done[at][0] < end:
            continue  # a run in it is a candidate already
        kinds = sum(any(map(is_kind, run)) for is_kind in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
        done.append((start, end, (YES if kinds > 2 else NO if kinds < 2 else SILENT, YES, YES),
                     _features(run, len(_DIGIT.findall(run)), YES, YES)))
    return iter(sorted(done))


def _features(run: str, digits: int, named: int, context: int) -> tuple[int, ...]:
    return (min(len(run) // 16, 4), 4 * digits // len(run), int(run != run.lower() and run != run.upper()),
            int(named == YES), int(named == NO), int(context == YES), int(context == NO))


def estimate_reliability(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each pattern of votes means yes, by expectation-maximisation.

    ``votes`` has a row per distinct pattern and ``times`` how often it occurs.
    Each labeler has its own chances of every vote given the truth; a start
    from the majority of votes fixes which class is which.
    """
    yes, no = (votes == YES).sum(axis=1), (votes == NO).sum(axis=1)
    chance = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * times, chance * times])
        logs = np.log(weight.sum(axis=1) + 1)[:, None].repeat(len(votes), axis=1)
        for labeler in votes.T:
            share = np.stack([weight[:, labeler == v].sum(axis=1) + 1 for v in (NO, YES, SILENT)], axis=1)
            # a labeler is taken to be right more often than not
            share[0, NO] += 1
            share[1, YES] += 1
            logs += np.log(share / share.sum(axis=1, keepdims=True))[:, labeler]
        updated = logistic(logs[1] - logs[0])
        if np.abs(updated - chance).max() < 1e-9:
            break
        chance = updated
    return chance


@dataclass(frozen=True)
class SecretModel:
    """Coefficients of the span classifier; the intercept comes first."""

    coefficients: tuple[float, ...]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        return [("secret", start, end) for start, end, _, features in candidates(text)
                if self.coefficients[0] + np.dot(self.coefficients[1:], features) >= 0]


def fit_secrets(docs: DataFrame, text: str = "text") -> SecretModel:
    """Train the span classifier on the votes over all texts.

    Only counts of distinct votes and features leave the executors, a few
    thousand at most. Without candidates nothing is ever taken for a secret.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter((votes, features) for batch in batches for value in batch["text"]
                       for _, _, votes, features in candidates(value))
        if seen:
            yield pd.DataFrame({"votes": [list(v) for v, _ in seen], "features": [list(f) for _, f in seen],
                                "times": list(seen.values())})

    rows = (docs.select(known_text(text).alias("text")).mapInPandas(count, "votes array<int>, features array<int>, times long")
            .groupBy("votes", "features").agg(F.sum("times").alias("times")).orderBy("votes", "features").collect())
    if not rows:
        return SecretModel((-1.0, *[0.0] * 7))
    votes, features = (np.array([r[name] for r in rows], int) for name in ("votes", "features"))
    times = np.array([r["times"] for r in rows], float)
    patterns, of = np.unique(votes, axis=0, return_inverse=True)
    chance = estimate_reliability(patterns, np.bincount(of.ravel(), times))[of.ravel()]
    return SecretModel(tuple(map(float, fit_logistic(features, chance, times))))


def find_personal_data(docs: DataFrame, model: SecretModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """A row per document: ``doc_id``, counts per base kind, ``base_sha256`` and ``spans``.

    ``spans`` lists kind:start:end of all spans, comma-joined, by kind and then
    start, in code points with the end exclusive; ``base_sha256`` is the digest
    of that list without secrets. Null counts as empty.
    """
    counts = ", ".join(f"n_{k} long" for k in BASE)

    @F.pandas_udf(f"{counts}, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            base, more = base_spans(value), model.spans(value)
            listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
            kinds = Counter(k for k, _, _ in base)
            rows.append((*(kinds[k] for k in BASE), hashlib.sha256(listed.encode()).hexdigest(),
                         ",".join([*[listed] * bool(base), *(f"{k}:{a}:{b}" for k, a, b in more)])))
        out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in BASE), "base_sha256", "spans"], dtype=object)
        return out.astype({f"n_{k}": "int64" for k in BASE})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), find(known_text(text)).alias("_found")).select(
        "doc_id", "_found.*")


def masked(text: Column, model: SecretModel) -> Column:
    """The text with every span replaced by its kind in brackets, such as [EMAIL]; null stays null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for value in texts:
            parts, done = [], 0
            if value is None:
                out.append(None)
                continue
            # of overlapping spans the first one counts, and of those the longest; the others' rest goes with them
            for kind, start, end in sorted(base_spans(value) + model.spans(value), key=lambda s: (s[1], -s[2])):
                if start >= done:
                    parts += [value[done:start], f"[{kind.upper()}]"]
                done = max(done, end)
            out.append("".join([*parts, value[done:]]))
        return pd.Series(out, dtype=object)

    return mask(text)
