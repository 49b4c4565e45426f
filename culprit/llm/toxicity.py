"""Toxicity of texts, with disguised words restored first.

Writers hide words by look-alike signs (1d10t), spacing (i d i o t) and
repetition (iddiot, idiooot). Such a run of characters is a lattice: each sign
may stand for some letters or for nothing. The Viterbi path through it, under a
model of which letters follow each other in the corpus, is the restored word.
A spaced run may hold several words (a l o s e r), so its lattice leads through
the tree of all words that labelled texts use, from one word into the next.
The words of the restored text are then scored by what labelled texts teach.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culprit.llm.labelled import filtering_before_shuffles, fit_logistic_rows, labelled_texts, logistic
from culprit.llm.tables import known_text, stored

#: Signs that stand for letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Log chances that a writer uses a sign for a letter, puts in a sign that means nothing, or repeats a letter.
SIGN, NOTHING, AGAIN = -1.0, -4.0, -1.5
#: Log chance of each letter of a spaced word that labelled texts don't use.
UNKNOWN = -6.0
#: Log likelihood ratio from which a word's use tells toxic texts from clean ones.
CLEARLY = 6.0
#: Share of the labelled documents that use a word, from which it is common.
COMMON = 0.001
#: Leading letters that a word is also known by, since words of one stem are used alike.
STEM = 4
#: Entries after which a worker's memory of restored words starts afresh.
REMEMBERED = 200_000

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_PLAIN = re.compile(r"[^\W\d_]+")
_TWICE = re.compile(r"(.)\1")
_SIGNS = "".join(re.escape(c) for c in LOOKALIKES if not c.isalnum())
#: Three or more single characters with gaps between them. A sign begins such a run only after white space.
_SPACED = re.compile(rf"(?:(?<![^\W_])[^\W_]|(?<!\S)[{_SIGNS}])(?:[\s.*_-]{{1,3}}(?:[^\W_]|[{_SIGNS}])){{2,}}(?![^\W_])")
_GAP = re.compile(r"[\s.*_-]+")
#: Signs at either end of a run that stand for no letter, so that the run means the same without them.
_MEANINGLESS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in LOOKALIKES)


@lru_cache(65536)
def _letter(char: str) -> int:
    """1 to 26 for a letter without its accent, 0 for anything else."""
    base = unicodedata.normalize("NFD", char.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 0


def letter_table() -> np.ndarray:
    """The number of each character of the basic plane, by code."""
    table = np.zeros(65536, np.int64)
    for code in range(0x250):  # Latin letters with all their accents
        table[code] = _letter(chr(code))
    return table


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each letter follows each pair of letters in all texts, as a 27 x 27 x 27 array (0: no letter)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, seen = letter_table(), np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for value in batch["text"]:
                letters = table[np.frombuffer(f"  {value}  ".encode("utf-16-le", "surrogatepass"), np.uint16)]
                seen += np.bincount(letters[:-2] * 729 + letters[1:-1] * 27 + letters[2:], minlength=27 ** 3)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"run": found, "times": seen[found]})

    rows = docs.select(known_text(text).alias("text")).mapInPandas(count, "run int, times long") \
        .groupBy("run").agg(F.sum("times").alias("times")).collect()
    counts = np.zeros(27 ** 3)
    for row in rows:
        counts[row["run"]] = row["times"]
    return counts.reshape(27, 27, 27)


class Restorer:
    """Restores disguised words under a letter model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.1  # how often a letter follows one letter
        after_one = pairs / pairs.sum(axis=1, keepdims=True)
        self._chance = np.log((counts + 5 * after_one[None]) / (counts.sum(axis=2, keepdims=True) + 5)).tolist()

    def __call__(self, run: str, nothing: float = NOTHING) -> str:
        """The likeliest letters behind a run of characters; ``nothing`` is the log chance that a look-alike means nothing."""
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for char in run.lower():
            own = _letter(char)
            meant = [own] if own else [ord(c) - 96 for c in LOOKALIKES.get(char, "")]
            cost = 0.0 if own else SIGN
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in paths.items():
                nexts = [((b, c), score + cost + self._chance[a][b][c], word + chr(96 + c)) for c in meant]
                if not own:
                    nexts.append(((a, b), score + (nothing if meant else NOTHING), word))
                elif own == b:
                    nexts.append(((a, b), score + AGAIN, word))
                for state, value, letters in nexts:
                    if state not in after or value > after[state][0]:
                        after[state] = value, letters
            paths = after
        return max((score + self._chance[a][b][0], word) for (a, b), (score, word) in paths.items())[1]


def _plain(char: str) -> str:
    """A Latin letter in its basic form; any other character stays."""
    letter = _letter(char)
    return chr(96 + letter) if letter else char


@dataclass(eq=False, slots=True)
class Branch:
    """A place in a tree of words: the letter that leads here, those that lead on, and the word that ends here."""

    letter: str = ""
    next: dict[str, Branch] = field(default_factory=dict)
    word: str = ""
    chance: float = -math.inf


def word_tree(used: dict[str, float]) -> Branch:
    """The tree of all words; of words that differ in accents only, the likeliest ends at their branch."""
    root = Branch()
    for word, chance in used.items():
        at = root
        for letter in map(_plain, word):
            at = at.next.setdefault(letter, Branch(letter))
        if chance > at.chance:
            at.word, at.chance = word, chance
    return root


@dataclass
class Words:
    """The distinct words of a text, disguised ones restored, with the leading letters of each."""

    restore: Restorer
    used: dict[str, float] = field(default_factory=dict)  # log chance of each word of the labelled texts
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)
    restored: dict[str, str] = field(default_factory=dict)

    @cached_property
    def tree(self) -> Branch:
        return word_tree(self.used)

    def _restored(self, form: str) -> str:
        word = self.restored.get(form)
        if word is None:
            if len(self.restored) >= REMEMBERED:
                self.restored.clear()
            word = self.restored[form] = self.restore(form)
        return word

    def _features(self, run: str) -> tuple[str, ...]:
        if run.isascii() and run.isalpha() and not _TWICE.search(run.lower()):  # most runs: nothing to restore
            word = run.lower()
            return (word, word[:STEM] + "*") if len(word) > 1 else ()
        word = _EDGES.sub("", run).lower()
        words = {word} if word else set()
        if not _PLAIN.fullmatch(word) or _TWICE.search(word):
            words |= {w for w in _PLAIN.findall(word)}
            words |= {self._restored(form) for form in {word, run.lower().strip(_MEANINGLESS)}}
        return tuple(f for w in words if len(w) > 1 for f in (w, w[:STEM] + "*"))

    def _spaced(self, run: str) -> list[str]:
        """The likeliest words behind characters that were spaced; letters between known words stay together."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]  # score, start of the last word, and the word if known
        paths: dict[Branch, tuple[float, int]] = {}  # words that are under way: score and start
        for end, char in enumerate(run, 1):
            own = _plain(char)
            meant = [(own, 0.0), *((c, SIGN) for c in LOOKALIKES.get(char, ""))]
            after: dict[Branch, tuple[float, int]] = {}
            for at, (score, start) in [(self.tree, (best[-1][0], end - 1)), *paths.items()]:
                steps = [(at.next[c], score + cost) for c, cost in meant if c in at.next]
                if own == at.letter:
                    steps.append((at, score + AGAIN))
                elif start < end - 1 and not _letter(char):  # a look-alike with gaps around it is there for a letter
                    steps.append((at, score + (4 * NOTHING if char in LOOKALIKES else NOTHING)))
                for to, value in steps:
                    after[to] = max(after.get(to, (-math.inf, 0)), (value, start))
            paths = after
            best.append(max([(best[-1][0] + UNKNOWN, end - 1, ""), *(
                (score + at.chance, start, at.word) for at, (score, start) in paths.items() if at.word and end - start > 1)]))
        words, end, unknown = [], len(run), len(run)
        while end:
            _, start, word = best[end]
            if word or not start:
                words += [word, run[end if word else 0:unknown]]
                unknown = start
            end = start
        return [w for w in words if w]

    def __call__(self, text: str) -> set[str]:
        found: set[str] = set()
        for run in set(text.split()):
            features = self.known.get(run)
            if features is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                features = self.known[run] = self._features(run)
            found.update(features)
        for spaced in set(_SPACED.findall(text)):
            for word in self._spaced(_GAP.sub("", spaced).lower()):
                found.update(self._features(word))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Letter counts, the weight of each telling word, the log chance of each word, and the calibration's intercept and slope."""

    letters: np.ndarray
    weights: dict[str, float]
    used: dict[str, float]
    intercept: float
    slope: float

    def evidence(self):
        """A function from a text to the summed weight of its telling words, damped by how many words it has."""
        words = Words(Restorer(self.letters), self.used)

        def weigh(text: str) -> float:
            found = words(text)
            return sum(self.weights[w] for w in found & self.weights.keys()) / (len(found) + 20) ** 0.5
        return weigh


def _telling(counts: DataFrame, toxic: int, clean: int) -> tuple[dict[str, float], dict[str, float]]:
    """Words that toxic texts use more often than chance explains, with their log ratio, and how likely each word is.

    A word counts if its use by the two classes differs clearly. The second
    result holds the log chances of telling and of common words, both classes
    weighing the same. Rarer words are as good as unknown, and there can be no
    more common words than texts have words, over ``COMMON``.
    """
    if not toxic or not clean:
        return {}, {}
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)

    def part(k: Column, n: int) -> Column:
        rate = k / n
        return (F.when(k > 0, k * F.log(rate / share)).otherwise(0.0)
                + F.when(k < n, (n - k) * F.log((1 - rate) / (1 - share))).otherwise(0.0))

    ratio = part(F.col("toxic"), toxic) + part(F.col("clean"), clean)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    tells = (F.col("weight") > 1) & (F.col("ratio") > CLEARLY)
    use = F.col("toxic") / toxic + F.col("clean") / clean
    rows = (counts.where(share < 1).withColumn("ratio", ratio).withColumn("weight", weight)
            .withColumn("tells", tells).withColumn("use", use)
            .where(F.col("tells") | (~F.col("word").endswith("*") & (F.col("use") >= 2 * COMMON)))
            .orderBy("word").select("word", "weight", "tells", "use").collect())
    words = [r for r in rows if not r["word"].endswith("*")]
    total = sum(r["use"] for r in words)
    return {r["word"]: r["weight"] for r in rows if r["tells"]}, {r["word"]: math.log(r["use"] / total) for r in words}


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic") -> ToxicityModel:
    """Count letters over all documents, and learn telling words from all labelled ones.

    Only labels for which ``learn`` holds are used. A quarter of the labelled
    documents calibrates the score, the others teach the words. Without toxic
    or clean examples no word tells anything, and all scores are alike.
    """
    letters = letter_counts(docs)
    teaching, calibrating = labelled_texts(docs, labels, label, learn)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen = Words(Restorer(letters)), {0: Counter(), 1: Counter()}

        def counted() -> pd.DataFrame:
            every = list(seen[0].keys() | seen[1].keys())
            return pd.DataFrame({"word": pd.Series(every, dtype=object), "toxic": [seen[1][w] for w in every], "clean": [seen[0][w] for w in every]})

        for batch in batches:
            for text, kind in zip(batch["text"], batch["label"]):
                seen[kind].update(words(text))
                seen[kind][""] += 1  # the empty word counts the texts
                if len(seen[0]) + len(seen[1]) >= REMEMBERED:
                    yield counted()
                    seen = {0: Counter(), 1: Counter()}
        yield counted()

    with filtering_before_shuffles(docs.sparkSession):  # many texts have no label
        counts = stored(teaching.mapInPandas(count, "word string, toxic long, clean long").groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean > 2 or word = ''"), "word_counts")
    texts = counts.where("word = ''").first()
    weights, used = _telling(counts.where("word != ''"), texts["toxic"], texts["clean"]) if texts else ({}, {})
    untried = ToxicityModel(letters, weights, used, 0.0, 1.0)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = untried.evidence()
        for batch in batches:
            yield pd.DataFrame({"x": [found(t) for t in batch["text"]], "label": batch["label"]})

    with filtering_before_shuffles(docs.sparkSession):
        tried = stored(calibrating.mapInPandas(evidence, "x double, label int"), "evidence")
    intercept, slope = fit_logistic_rows(tried)
    return ToxicityModel(letters, weights, used, intercept, slope)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """The documents with the chance that their whole text is toxic in column ``name``; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = model.evidence()
        for texts in batches:
            x = np.array([found(t) for t in texts], float)
            yield pd.Series(logistic(model.intercept + model.slope * x))

    return docs.withColumn(name, score(known_text(text)))
