"""Failure-inducing input minimisation (delta debugging) on Spark.

The search shrinks a failing row set to *causes*: subsets that still fail and
pass with any one row removed (1-minimal). A case is ``(S, n, offset)``; each
round applies the first rule that fits:

1. ``|S| <= min_size``: report S.
2. Cut S into n chunks. If chunks fail, continue with ``(chunk, 2, 0)``.
3. Else try complements ``S - chunk_c`` for ``c = (j + offset) mod n``; if some
   fail, continue with ``(complement, max(n - 1, 2), c)``.
4. Else, if ``n < |S|``, continue with ``(S, min(2n, |S|), offset)``.
5. Else report S.

``strategy="first"`` follows the first match, ``"all"`` follows every match
(offset 0) and drops cases already seen. Empty trials and trials equal to
their whole case are never run. With two chunks, the complements are the
chunks themselves and are not tested again.

A trial counts, towards ``max_tests`` and in the trial log, in the round whose
rules read its verdict: chunks and then complements, up to the first that
fails when only one branch is followed. Row sets tested ahead to save jobs
count only once a round needs them, so counts do not depend on the data's size.

Execution. The rows never reach the driver. They are numbered once in key
order and written, sorted, to the run folder. For contiguous splitters a case
is then a short list of position ranges, so the driver holds ranges and
verdicts only. Each round is one batched query over every open case: trial
ranges are attached to rows either as literal conditions (few ranges) or by a
broadcast equi-join on a position bucket (many ranges), the scan reads only
the row groups inside the round's ranges, and the failure test groups by
trial. When a round's trials hold many rows, chunks are tested first and the
complements only of cases with no failing chunk; small rounds test both in
one query, which halves the number of jobs.

A search that starts one case per group keeps cases and trials as tables in
the run folder (``GroupMinimizer``), since failing groups grow with the input,
and the driver reads only how many cases are open.

Splitters that do not cut ranges (random, round-robin, user-defined) keep each
open case's rows in a table ``(case_id, rel, ...)``, rewritten each round
(``MembershipMinimizer``); ``rel`` is a row's position in its case, carried
over arithmetically where the splitter allows it and otherwise recomputed
with ``with_position``, never with a window over a whole case.

With ``resumable=True`` the search state is written to the run folder after
every round, so a stopped search resumes from its last round and ends with
the causes of an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from culprit.operators.splits import (cumulative_bounds, equal_chunk, idiv, random_chunk,
                                      round_robin_chunk, with_position,
                                      write_positioned)
from culprit.runtime import run_folder

# Trial tables up to this many rows are broadcast to the row scan.
BROADCAST_TRIAL_ROWS = 200_000
# Up to this many (trial, range) pairs are attached as literal conditions.
INLINE_RANGES = 48
# Target size of the bucketed trial table of one query.
TRIAL_BUCKET_ROWS = 16_384
# Levels of chunk halving tested ahead in small rounds.
LOOKAHEAD = 3
# Rounds whose trials hold at most this many rows test chunks and complements
# in one query.
COMBINE_ROWS = 2_000_000

# Chunks of a case, over all its cuts, that are tested ahead in a search with many groups.
CHUNKS_AHEAD = 64
# Positions that share a bucket when rows meet the trials of many groups.
GROUP_BUCKET = 32

Ranges = tuple[tuple[int, int], ...]


class BudgetExhausted(RuntimeError):
    """The search needed more trials than its ``max_tests`` budget. ``result``
    holds the causes and the trial log up to then."""

    result: "SearchResult"


class SearchStopped(RuntimeError):
    """The search was stopped after a round; its state is saved."""


# ---------------------------------------------------------------- ranges

def normalize(ranges: Sequence[Sequence[int]]) -> Ranges:
    out: list[list[int]] = []
    for lo, hi in sorted((int(a), int(b)) for a, b in ranges if b > a):
        if out and lo <= out[-1][1]:
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return tuple((a, b) for a, b in out)


def size_of(ranges: Ranges) -> int:
    return sum(hi - lo for lo, hi in ranges)


def slice_ranges(ranges: Ranges, a: int, b: int) -> Ranges:
    """Absolute ranges of relative positions ``[a, b)`` of a case."""
    out, seen = [], 0
    for lo, hi in ranges:
        n = hi - lo
        s, e = max(a - seen, 0), min(b - seen, n)
        if s < e:
            out.append((lo + s, lo + e))
        seen += n
    return normalize(out)


def minus_ranges(ranges: Ranges, a: int, b: int) -> Ranges:
    return normalize(slice_ranges(ranges, 0, a) + slice_ranges(ranges, b, size_of(ranges)))


def envelope(ranges: Sequence[tuple[int, int]], limit: int = 32) -> Ranges:
    """At most ``limit`` ranges covering ``ranges``, merging the smallest gaps."""
    r = list(normalize(ranges))
    if len(r) <= limit:
        return tuple(r)
    gaps = sorted(range(len(r) - 1), key=lambda i: r[i + 1][0] - r[i][1])
    join = set(gaps[: len(r) - limit])
    out = [r[0]]
    for i in range(1, len(r)):
        if i - 1 in join:
            out[-1] = (out[-1][0], r[i][1])
        else:
            out.append(r[i])
    return tuple(out)


# ---------------------------------------------------------------- splitters

class Splitter:
    """Cuts a case of ``size`` rows into ``n`` chunks."""

    contiguous = False

    def bounds(self, size: int, n: int) -> list[tuple[int, int]]:
        """Relative ``[lo, hi)`` of each chunk (contiguous splitters)."""
        raise NotImplementedError

    def chunk(self, rel: Column, row_id: Column, n: Column, size: Column) -> Column:
        """Chunk of a row from its position ``rel`` in the case."""
        raise NotImplementedError

    def sizes(self, size: int, n: int) -> list[int] | None:
        """Chunk sizes when they follow from ``size`` and ``n``, else None."""
        return None

    def next_rel(self, rel: Column, kind: Column, c: Column, n: Column) -> Column | None:
        """Position in the new case when it follows from the old one."""
        return None

    # True when ``chunk`` reads ``rel`` only for cases with ``n >= size``.
    rel_only_when_singletons = False


class EqualSplit(Splitter):
    """Contiguous chunks, ``chunk = floor(pos * n / size)``."""

    contiguous = True

    def bounds(self, size, n):
        return [(-(-c * size // n), -(-(c + 1) * size // n)) for c in range(n)]

    def chunk(self, rel, row_id, n, size):
        return equal_chunk(rel, n, size)


class WeightedSplit(Splitter):
    """Contiguous chunks sized in proportion to ``weights``, used in turn when
    a case is cut into more chunks than there are weights."""

    contiguous = True

    def __init__(self, weights: Sequence[float]):
        cumulative_bounds(weights)
        self.weights = list(weights)

    def bounds(self, size, n):
        w = [self.weights[i % len(self.weights)] for i in range(n)]
        if sum(w) == 0:
            return EqualSplit().bounds(size, n)
        b, total = cumulative_bounds(w)
        return [(-(-b[i] * size // total), -(-b[i + 1] * size // total)) for i in range(n)]


class RandomSplit(Splitter):
    """Seeded pseudo-random chunks: ``u(seed:split:n:size:row_id) mod n``. Once n
    reaches the case size, chunks are single rows, so the search still ends
    on a 1-minimal cause."""

    rel_only_when_singletons = True

    def __init__(self, seed: int | str = 42):
        self.seed = str(seed)

    def chunk(self, rel, row_id, n, size):
        # the case's size is part of the key: a chunk that is cut again falls apart in another way
        key = F.concat_ws(":", n.cast("string"), size.cast("string"), row_id.cast("string"))
        return F.when(n >= size, rel.cast("int")).otherwise(
            random_chunk(key, n, f"{self.seed}:split"))


class RoundRobinSplit(Splitter):
    """Chunk ``c`` holds the case positions ``p`` with ``p mod n = c``."""

    def chunk(self, rel, row_id, n, size):
        return round_robin_chunk(rel, n)

    def sizes(self, size, n):
        return [(size - c + n - 1) // n for c in range(n)]

    def next_rel(self, rel, kind, c, n):
        q, r = idiv(rel, n), F.pmod(rel, n.cast("long"))
        return (F.when(kind == "chunk", q)
                .when(kind == "complement", rel - q - (r > c).cast("long"))
                .otherwise(rel))


class CustomSplit(Splitter):
    """A user-defined splitter: ``fn(rel, row_id, n, size) -> chunk`` in
    ``[0, n)`` as a Spark column expression."""

    def __init__(self, fn: Callable[[Column, Column, Column, Column], Column]):
        self.fn = fn

    def chunk(self, rel, row_id, n, size):
        return self.fn(rel, row_id, n, size)


# ---------------------------------------------------------------- state

@dataclass
class Case:
    case_id: int
    parent_id: int | None
    n: int
    off: int
    size: int
    ranges: Ranges = ()
    home: int = 0

    def key(self):
        return (self.ranges, self.n) if self.ranges else (self.case_id,)


@dataclass
class SearchState:
    round: int = 0
    open: list[Case] = field(default_factory=list)
    causes: list[Case] = field(default_factory=list)
    seen: set = field(default_factory=set)
    next_id: int = 1
    tests: int = 0
    trials: list[dict] = field(default_factory=list)
    done: bool = False

    def to_json(self) -> str:
        def case(c: Case):
            d = asdict(c)
            d["ranges"] = [list(r) for r in c.ranges]
            return d

        def key(k):
            return json.dumps([[list(r) for r in k[0]], k[1]] if len(k) == 2 else list(k))
        return json.dumps({
            "round": self.round, "open": [case(c) for c in self.open],
            "causes": [case(c) for c in self.causes], "seen": [key(k) for k in self.seen],
            "next_id": self.next_id, "tests": self.tests, "trials": self.trials,
            "done": self.done})

    @staticmethod
    def from_json(text: str) -> "SearchState":
        d = json.loads(text)

        def case(x):
            x["ranges"] = tuple(tuple(r) for r in x["ranges"])
            return Case(**x)

        def key(s):
            v = json.loads(s)
            if len(v) == 2 and isinstance(v[0], list):
                return (tuple(tuple(r) for r in v[0]), v[1])
            return tuple(v)
        return SearchState(d["round"], [case(c) for c in d["open"]],
                           [case(c) for c in d["causes"]], {key(s) for s in d["seen"]},
                           d["next_id"], d["tests"], d["trials"], d["done"])


TRIAL_LOG_SCHEMA = ("case_id bigint, parent_case_id bigint, round int, kind string, "
                    "chunks int, chunk_index int, case_rows bigint, trial_rows bigint, "
                    "failed boolean, elapsed_us bigint")


@dataclass
class Trial:
    """One row set to test: the whole case, or chunk / complement ``c``."""
    case: Case
    kind: str
    c: int | None
    size: int
    order: int = 0
    ranges: Ranges = ()
    failed: bool = False
    elapsed_us: int = 0

    @property
    def tells(self) -> bool:
        """An empty trial, or one equal to its whole case, tells nothing."""
        return self.kind == "confirm" or 0 < self.size < self.case.size


def range_trials(splitter: Splitter, case: Case) -> tuple[list[Trial], list[Trial]]:
    """Chunks and complements of a case made of position ranges."""
    chunks, comps = [], []
    bounds = splitter.bounds(case.size, case.n)
    for c, (lo, hi) in enumerate(bounds):
        if 0 < hi - lo < case.size:
            chunks.append(Trial(case, "chunk", c, hi - lo,
                                ranges=slice_ranges(case.ranges, lo, hi)))
    for j in range(case.n if case.n > 2 else 0):
        c = (j + case.off) % case.n
        lo, hi = bounds[c]
        if 0 < hi - lo < case.size:
            comps.append(Trial(case, "complement", c, case.size - (hi - lo), j,
                               minus_ranges(case.ranges, lo, hi)))
    return chunks, comps


# ---------------------------------------------------------------- search

class Minimizer:
    """Range-based search; see the module docstring.

    ``rows`` must have a unique orderable ``key`` column. ``test`` is either a
    batched test (an object with ``failing(rows, keys) -> DataFrame`` of the
    failing key values) or a plain ``Callable[[DataFrame], bool]``, which
    costs one Spark action per trial. ``by`` starts one case per group of
    those columns. ``hidden`` columns travel with the rows and are returned
    with causes but never shown to the test.

    ``trace`` is for a ``GroupTest`` and rows of which most are in groups that
    pass. No part of such a group fails, so trials over position ranges read only the
    rows of failing groups; cases, trials and causes are the same."""

    def __init__(self, rows: DataFrame, test, splitter: Splitter | None = None,
                 strategy: str = "first", min_size: int = 1, max_tests: int | None = None,
                 by: Sequence[str] = (), key: str = "row_id", hidden: Sequence[str] = (),
                 folder: str | None = None, resumable: bool = False,
                 stop_after: int | None = None, trace: bool = False):
        if strategy not in ("first", "all"):
            raise ValueError(f"unknown strategy {strategy!r}")
        if min_size < 1:
            raise ValueError("min_size must be at least 1")
        self.spark: SparkSession = rows.sparkSession
        self.source, self.test = rows, test
        self.splitter = splitter or EqualSplit()
        self.strategy, self.min_size, self.max_tests = strategy, min_size, max_tests
        self.by, self.key, self.hidden = list(by), key, list(hidden)
        self.folder = folder or run_folder(self.spark, "search")
        self.resumable = resumable or stop_after is not None
        self.stop_after = stop_after
        self.trace = trace
        self.rows: DataFrame | None = None
        self.tested: DataFrame | None = None
        self.n_rows = 0
        self.verdicts: dict[Ranges, tuple[bool, int]] = {}

    # -- rows ------------------------------------------------------------
    def _materialize_rows(self, resume: bool) -> int:
        if not resume:
            write_positioned(self.source, [*self.by, self.key], f"{self.folder}/numbered")
        self.rows = self.spark.read.parquet(f"{self.folder}/numbered/rows")
        self.n_rows = self.rows.count()
        self.tested = self.rows
        if self.trace:
            failing = self.test.failing_groups(self.rows).select("prefix")
            self.rows.join(failing, "prefix", "left_semi").write.mode("overwrite").parquet(f"{self.folder}/tested")
            self.tested = self.spark.read.parquet(f"{self.folder}/tested")
        return self.n_rows

    def _start_cases(self, n: int, state: SearchState) -> list[Case]:
        if n == 0:
            return []
        if not self.by:
            return [self._new(state, None, ((0, n),), 2, 0)]
        groups = (self.rows.groupBy(*self.by)
                  .agg(F.min("pos").alias("lo"), (F.max("pos") + 1).alias("hi"))
                  .orderBy("lo"))
        if self.max_tests is not None:  # each group costs a trial, so the budget ends before later groups
            groups = groups.limit(self.max_tests + 1)
        groups = groups.collect()
        return [self._new(state, None, ((int(g["lo"]), int(g["hi"])),), 2, 0) for g in groups]

    def _new(self, state, parent: Case | None, ranges: Ranges, n: int, off: int,
             size: int | None = None) -> Case:
        c = Case(state.next_id, parent.case_id if parent else None, n, off,
                 size_of(ranges) if size is None else size, ranges, state.round)
        state.next_id += 1
        return c

    # -- evaluating trials -----------------------------------------------
    def _ranged_rows(self, trials: list[tuple[int, Ranges]], rows: DataFrame | None = None) -> DataFrame:
        """Rows of each trial with ``_trial``, from ``rows`` or all; a row of several trials repeats."""
        pairs = [(tid, lo, hi) for tid, rg in trials for lo, hi in rg]
        pos = F.col("pos")
        scan = self.rows if rows is None else rows
        cover = envelope([(lo, hi) for _, lo, hi in pairs])
        if cover != ((0, self.n_rows),):
            cond = None
            for lo, hi in cover:
                c = (pos >= F.lit(lo)) & (pos < F.lit(hi))
                cond = c if cond is None else cond | c
            scan = scan.where(cond)
        if len(pairs) <= INLINE_RANGES:
            hits = F.array(*[F.when((pos >= F.lit(lo)) & (pos < F.lit(hi)), F.lit(tid))
                             for tid, lo, hi in pairs])
            return (scan.withColumn("_trial", F.explode(hits))
                    .where(F.col("_trial").isNotNull())
                    .withColumn("_trial", F.col("_trial").cast("long")))
        # Bucket width for this query: the trial table stays near
        # TRIAL_BUCKET_ROWS rows whatever the ranges cover.
        width = max(1, -(-sum(hi - lo for _, lo, hi in pairs) // TRIAL_BUCKET_ROWS))
        spec = [(tid, b, lo, hi) for tid, lo, hi in pairs
                for b in range(lo // width, (hi - 1) // width + 1)]
        tdf = self.spark.createDataFrame(spec, "_trial long, _bucket long, _lo long, _hi long")
        if len(spec) <= BROADCAST_TRIAL_ROWS:
            tdf = F.broadcast(tdf)
        return (scan.withColumn("_bucket", idiv(pos, width)).join(tdf, "_bucket")
                .where((pos >= F.col("_lo")) & (pos < F.col("_hi")))
                .drop("_bucket", "_lo", "_hi"))

    def _trial_rows(self, trials: list[Trial]) -> DataFrame:
        return self._ranged_rows([(i, t.ranges) for i, t in enumerate(trials)], self.tested)

    def _failing(self, df: DataFrame) -> set[int]:
        """Failing ``_trial`` values of rows carrying ``_trial``."""
        df = df.drop(*self.hidden)
        if hasattr(self.test, "failing"):
            return {int(r[0]) for r in self.test.failing(df, ["_trial"]).collect()}
        out = set()
        for t in sorted(int(r[0]) for r in df.select("_trial").distinct().collect()):
            if self.test(df.where(F.col("_trial") == t).drop("_trial")):
                out.add(t)
        return out

    def _evaluate(self, trials: list[Trial],
                  lookahead: Sequence[tuple[Case, Ranges]] = ()) -> None:
        """Set ``failed`` of every trial. Verdicts are cached by position
        ranges, so a row set is tested once. ``lookahead`` row sets are tested
        in the same query for the rounds to come."""
        todo: dict = {}
        for t in trials:
            if t.ranges not in self.verdicts:
                todo.setdefault(t.ranges or id(t), t)
        for case, rg in lookahead:
            if rg not in self.verdicts and rg not in todo:
                todo[rg] = Trial(case, "lookahead", None, size_of(rg), ranges=rg)
        run = list(todo.values())
        if run:
            t0 = time.perf_counter()
            fails = self._failing(self._trial_rows(run))
            per = int((time.perf_counter() - t0) * 1e6 / len(run))
            for i, t in enumerate(run):
                t.failed, t.elapsed_us = i in fails, per
                if t.ranges:
                    self.verdicts[t.ranges] = (t.failed, per)
        for t in trials:
            if t.ranges:
                t.failed, t.elapsed_us = self.verdicts[t.ranges]

    def _use(self, state: SearchState, trials: list[Trial], first: bool = False) -> list[Trial]:
        """Count and log trials as the rules read them; returns those that
        fail, only the first of them when ``first``."""
        failing = []
        for t in trials:
            if not t.tells:
                continue
            if self.max_tests is not None and state.tests >= self.max_tests:
                raise BudgetExhausted(f"search needs more than {self.max_tests} trials")
            state.tests += 1
            state.trials.append({
                "case_id": t.case.case_id, "parent_case_id": t.case.parent_id,
                "round": state.round, "kind": t.kind,
                "chunks": None if t.kind == "confirm" else t.case.n,
                "chunk_index": t.c, "case_rows": t.case.size, "trial_rows": t.size,
                "failed": t.failed, "elapsed_us": t.elapsed_us})
            if t.failed:
                failing.append(t)
                if first:
                    break
        return failing

    def _lookahead(self, cases: list[Case], depth: int | None = None) -> list[tuple[Case, Ranges]]:
        """Row sets the next ``depth`` rounds test if chunks keep failing: the
        halves of every chunk, their halves, and so on. Deep for one or two
        open cases, where rounds are latency-bound; one level otherwise."""
        if depth is None:
            depth = LOOKAHEAD if len(cases) <= 2 else 1
        out = []
        for case in cases:
            level = [slice_ranges(case.ranges, lo, hi)
                     for lo, hi in self.splitter.bounds(case.size, case.n)
                     if 0 < hi - lo < case.size]
            for _ in range(depth):
                nxt = []
                for rg in level:
                    k = size_of(rg)
                    if k <= max(self.min_size, 1):
                        continue
                    for a, b in self.splitter.bounds(k, 2):
                        if 0 < b - a < k:
                            nxt.append(slice_ranges(rg, a, b))
                out += [(case, r) for r in nxt]
                level = nxt
        return out

    # -- the rules -------------------------------------------------------
    def _prepare(self, state: SearchState, cases: list[Case]) -> None:
        """Hook run before a round's trials are built."""

    def _trials_of(self, case: Case) -> tuple[list[Trial], list[Trial]]:
        return range_trials(self.splitter, case)

    def _derive(self, state: SearchState,
                picks: list[tuple[Case, Trial | None, int, int]]) -> list[Case]:
        out = []
        for parent, t, n, off in picks:
            if t is None:
                out.append(self._new(state, parent, parent.ranges, n, off))
            else:
                out.append(self._new(state, parent, t.ranges, n, off, t.size))
        return out

    def _round(self, state: SearchState):
        first = self.strategy == "first"
        splitting = []
        for c in state.open:
            (state.causes if c.size <= self.min_size else splitting).append(c)
        if not splitting:
            state.open = []
            return
        self._prepare(state, splitting)
        chunk_t, comp_t = {}, {}
        for c in splitting:
            chunk_t[c.case_id], comp_t[c.case_id] = self._trials_of(c)
        all_chunks = [t for c in splitting for t in chunk_t[c.case_id]]
        all_comps = [t for c in splitting for t in comp_t[c.case_id]]
        combined = sum(t.size if t.size >= 0 else t.case.size
                       for t in all_chunks + all_comps) <= COMBINE_ROWS
        batch = all_chunks + (all_comps if combined else [])
        known = all(t.ranges and t.ranges in self.verdicts for t in batch)
        self._evaluate(batch, self._lookahead(splitting) if combined and not known else ())
        if not combined:
            self._evaluate([t for c in splitting
                            if not any(t.failed for t in chunk_t[c.case_id])
                            for t in comp_t[c.case_id]])
        picks = []
        for c in splitting:
            chunks = self._use(state, chunk_t[c.case_id], first)
            comps = [] if chunks else self._use(state, comp_t[c.case_id], first)
            picks += [(c, t, 2, 0) for t in chunks]
            picks += [(c, t, max(c.n - 1, 2), t.c if first else 0) for t in comps]
            if not chunks and not comps:
                if c.n < c.size:
                    picks.append((c, None, min(2 * c.n, c.size), c.off))
                else:
                    state.causes.append(c)
        nxt = self._derive(state, picks)
        if not first:
            kept = []
            for c in nxt:
                if c.key() not in state.seen:
                    state.seen.add(c.key())
                    kept.append(c)
            nxt = kept
        state.open = nxt

    # -- state -----------------------------------------------------------
    def _save(self, state: SearchState):
        if not self.resumable:
            return
        path = f"{self.folder}/state/round={state.round:06d}"
        self.spark.createDataFrame([(state.to_json(),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(path)

    def _load(self) -> SearchState | None:
        if not self.resumable:
            return None
        try:
            saved = self.spark.read.text(f"{self.folder}/state")
        except AnalysisException:
            return None
        last = saved.orderBy(F.col("round").desc()).select("value").first()
        return SearchState.from_json(last["value"]) if last else None

    def _start(self, state: SearchState, n: int):
        state.open = self._confirm(state, self._start_cases(n, state))
        state.seen = {c.key() for c in state.open}

    def _confirm(self, state: SearchState, cases: list[Case]) -> list[Case]:
        trials = [Trial(c, "confirm", None, c.size, ranges=c.ranges) for c in cases]
        ahead = []
        if self.splitter.contiguous and sum(c.size for c in cases) * 3 <= COMBINE_ROWS:
            for c in cases:
                for lo, hi in self.splitter.bounds(c.size, c.n):
                    if 0 < hi - lo < c.size:
                        ahead.append((c, slice_ranges(c.ranges, lo, hi)))
            ahead += self._lookahead(cases)
        self._evaluate(trials, ahead)
        return [t.case for t in self._use(state, trials)]

    def _resume(self, state: SearchState):
        """Hook run when a saved state is loaded."""

    def run(self) -> "SearchResult":
        state = self._load()
        n = self._materialize_rows(state is not None)
        resumed = state is not None
        state = state or SearchState()
        try:
            if resumed:
                self._resume(state)
            else:
                self._start(state, n)
                self._save(state)
            while state.open and not state.done:
                if self.stop_after is not None and state.round >= self.stop_after:
                    raise SearchStopped(f"stopped after round {state.round}; state in {self.folder}")
                state.round += 1
                self._round(state)
                if not state.open:
                    state.done = True
                self._save(state)
        except BudgetExhausted as e:
            e.result = SearchResult(self, state)
            raise
        return SearchResult(self, state)

    # -- results ---------------------------------------------------------
    def cause_rows(self, causes: list[Case]) -> DataFrame:
        """Rows of each cause with ``_trial``, its index in ``causes``."""
        return self._ranged_rows([(i, c.ranges) for i, c in enumerate(causes)])


class MembershipMinimizer(Minimizer):
    """The same search for splitters that do not cut position ranges."""

    def _lookahead(self, cases):
        return []

    def _members_path(self, rnd: int) -> str:
        return f"{self.folder}/members/round={rnd:06d}"

    def _start(self, state: SearchState, n: int):
        self.row_sets: set[tuple] = set()
        super()._start(state, n)
        if state.open:
            # A starting case is one range of positions, so a row's place in
            # it is its position minus the range's start.
            rows = self._ranged_rows([(c.case_id, c.ranges) for c in state.open])
            starts = F.broadcast(self.spark.createDataFrame(
                [(c.case_id, c.ranges[0][0]) for c in state.open], "case_id long, _lo long"))
            rows = (rows.withColumnRenamed("_trial", "case_id").join(starts, "case_id")
                    .withColumn("rel", F.col("pos") - F.col("_lo")).drop("_lo"))
            self._write(0, rows, ranked=False)

    def _resume(self, state: SearchState):
        self.row_sets = set()
        if state.open:
            self.members = self.spark.read.parquet(self._members_path(state.open[0].home))

    def _write(self, rnd: int, df: DataFrame, ranked: bool):
        """Write members ``(case_id, rel, row columns)``; ``ranked`` frames carry
        a global position ``_g`` in ``(case_id, pos)`` order to rebase."""
        if ranked:
            start = df.groupBy("case_id").agg(F.min("_g").alias("_s"))
            df = (df.join(F.broadcast(start), "case_id")
                  .withColumn("rel", F.col("_g") - F.col("_s")).drop("_g", "_s"))
        path = self._members_path(rnd)
        df.select("case_id", "rel", *self.rows.columns).write.mode("overwrite").parquet(path)
        self.members = self.spark.read.parquet(path)

    def _prepare(self, state: SearchState, cases: list[Case]):
        info = F.broadcast(self.spark.createDataFrame(
            [(c.case_id, c.n, c.size) for c in cases], "case_id long, _n int, _size long"))
        members = self.members
        if self.splitter.rel_only_when_singletons:
            # Ranks are needed only in cases cut into single rows, which hold
            # at most n rows each; a window over such a case is bounded.
            small = [c.case_id for c in cases if c.n >= c.size]
            if small:
                w = Window.partitionBy("case_id").orderBy("pos")
                ids = F.col("case_id").isin(small)
                members = (members.where(~ids).unionByName(
                    members.where(ids).withColumn("rel", (F.row_number().over(w) - 1).cast("long"))))
        self.assigned = members.join(info, "case_id").withColumn(
            "_chunk", self.splitter.chunk(F.col("rel"), F.col(self.key), F.col("_n"),
                                          F.col("_size")))
        self.chunk_sizes: dict[tuple[int, int], int] = {}
        # Cases whose chunk sizes the splitter cannot tell: their sizes are
        # counted in the same query as their trials.
        self.uncounted: set[int] = set()
        for c in cases:
            s = self.splitter.sizes(c.size, c.n)
            if s is None:
                self.uncounted.add(c.case_id)
            else:
                for ci, k in enumerate(s):
                    self.chunk_sizes[(c.case_id, ci)] = k

    def _trials_of(self, case: Case):
        if case.case_id in self.uncounted:
            return ([Trial(case, "chunk", c, -1) for c in range(case.n)],
                    [Trial(case, "complement", (j + case.off) % case.n, -1, j)
                     for j in range(case.n if case.n > 2 else 0)])
        chunks, comps = [], []
        for c in range(case.n):
            k = self.chunk_sizes.get((case.case_id, c), 0)
            if 0 < k < case.size:
                chunks.append(Trial(case, "chunk", c, k))
        for j in range(case.n if case.n > 2 else 0):
            c = (j + case.off) % case.n
            k = self.chunk_sizes.get((case.case_id, c), 0)
            if 0 < k < case.size:
                comps.append(Trial(case, "complement", c, case.size - k, j))
        return chunks, comps

    def _evaluate(self, trials: list[Trial],
                  lookahead: Sequence[tuple[Case, Ranges]] = ()) -> None:
        uncounted = any(t.size < 0 for t in trials)
        if not uncounted or not hasattr(self.test, "failing"):
            if uncounted:
                self._count_uncounted(trials)
            super()._evaluate([t for t in trials if t.tells], lookahead)
            return
        t0 = time.perf_counter()
        ids = sorted({t.case.case_id for t in trials if t.size < 0})
        verdicts = (self.test.failing(self._trial_rows(trials).drop(*self.hidden), ["_trial"])
                    .select(F.lit("f").alias("t"), F.col("_trial").cast("long").alias("a"),
                            F.lit(None).cast("long").alias("b"), F.lit(None).cast("long").alias("k")))
        sizes = (self.assigned.where(F.col("case_id").isin(ids))
                 .groupBy("case_id", "_chunk").count()
                 .select(F.lit("s").alias("t"), F.col("case_id").cast("long").alias("a"),
                         F.col("_chunk").cast("long").alias("b"), F.col("count").alias("k")))
        for r in verdicts.unionByName(sizes).collect():
            if r["t"] == "f":
                trials[r["a"]].failed = True
            else:
                self.chunk_sizes[(int(r["a"]), int(r["b"]))] = int(r["k"])
        self._fill_sizes(trials)
        per = int((time.perf_counter() - t0) * 1e6 / len(trials))
        for t in trials:
            t.elapsed_us = per

    def _fill_sizes(self, trials: list[Trial]):
        for t in trials:
            if t.size < 0:
                k = self.chunk_sizes.get((t.case.case_id, t.c), 0)
                t.size = k if t.kind == "chunk" else t.case.size - k
        for t in trials:
            t.failed = t.failed and t.tells

    def _count_uncounted(self, trials: list[Trial]):
        ids = sorted({t.case.case_id for t in trials if t.size < 0})
        for r in (self.assigned.where(F.col("case_id").isin(ids))
                  .groupBy("case_id", "_chunk").count().collect()):
            self.chunk_sizes[(int(r[0]), int(r[1]))] = int(r[2])
        self._fill_sizes(trials)

    def _trial_rows(self, trials: list[Trial]) -> DataFrame:
        if trials[0].kind == "confirm":
            return super()._trial_rows(trials)
        spec = [(t.case.case_id, t.kind, t.c, i) for i, t in enumerate(trials)]
        tdf = F.broadcast(self.spark.createDataFrame(
            spec, "case_id long, _kind string, _c int, _trial long"))
        keep = (((F.col("_kind") == "chunk") & (F.col("_chunk") == F.col("_c")))
                | ((F.col("_kind") == "complement") & (F.col("_chunk") != F.col("_c"))))
        return (self.assigned.join(tdf, "case_id").where(keep)
                .drop("_kind", "_c", "_chunk", "_n", "_size", "rel", "case_id"))

    def _derive(self, state, picks):
        out, sel = [], []
        for parent, t, n, off in picks:
            size = parent.size if t is None else t.size
            c = Case(state.next_id, parent.case_id, n, off, size, home=state.round)
            sel.append((c.case_id, parent.case_id, "same" if t is None else t.kind,
                        -1 if t is None else t.c))
            state.next_id += 1
            out.append(c)
        if not out:
            return out
        sdf = F.broadcast(self.spark.createDataFrame(
            sel, "_new long, case_id long, _kind string, _c int"))
        keep = (((F.col("_kind") == "chunk") & (F.col("_chunk") == F.col("_c")))
                | ((F.col("_kind") == "complement") & (F.col("_chunk") != F.col("_c")))
                | (F.col("_kind") == "same"))
        m = (self.assigned.join(sdf, "case_id").where(keep)
             .drop("case_id").withColumnRenamed("_new", "case_id"))
        rel = self.splitter.next_rel(F.col("rel"), F.col("_kind"), F.col("_c"), F.col("_n"))
        if rel is not None:
            self._write(state.round, m.withColumn("rel", rel), ranked=False)
        elif self.splitter.rel_only_when_singletons:
            self._write(state.round, m.withColumn("rel", F.lit(None).cast("long")), ranked=False)
        else:
            self._write(state.round, with_position(m, ["case_id", "pos"], name="_g"), ranked=True)
        return out if self.strategy == "first" else self._not_seen(state, out)

    def _not_seen(self, state: SearchState, cases: list[Case]) -> list[Case]:
        """Cases whose row set has not been cut into as many chunks before. Row
        sets are compared by count and 128 bits of hashes of their positions."""
        sets = {r[0]: tuple(r)[1:] for r in
                self.spark.read.parquet(self._members_path(state.round)).groupBy("case_id")
                .agg(F.count("*"), F.bit_xor(F.xxhash64("pos")),
                     F.bit_xor(F.xxhash64("pos", F.lit(1)))).collect()}
        kept = {}
        for c in cases:
            kept.setdefault((c.n, *sets[c.case_id]), c)
        new = [c for k, c in kept.items() if k not in self.row_sets]
        self.row_sets.update(kept)
        return new

    def cause_rows(self, causes: list[Case]) -> DataFrame:
        parts = []
        for rnd in sorted({c.home for c in causes}):
            ids = [(c.case_id, i) for i, c in enumerate(causes) if c.home == rnd]
            idx = F.broadcast(self.spark.createDataFrame(ids, "case_id long, _trial long"))
            parts.append(self.spark.read.parquet(self._members_path(rnd)).join(idx, "case_id")
                         .drop("case_id", "rel"))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows


_CASE = pa.struct([
    ("case_id", pa.int64()), ("parent_id", pa.int64()), ("round", pa.int32()), ("n", pa.int32()), ("off", pa.int32()),
    ("size", pa.int64()), ("ranges", pa.list_(pa.list_(pa.int64()))), ("open", pa.bool_()), ("confirmed", pa.bool_()), ("apart", pa.bool_())])
_TRIAL = pa.struct([
    ("case_id", pa.int64()), ("parent_case_id", pa.int64()), ("round", pa.int32()), ("kind", pa.string()), ("chunks", pa.int32()),
    ("chunk_index", pa.int32()), ("case_rows", pa.int64()), ("trial_rows", pa.int64()), ("failed", pa.bool_())])
_STEPS = pa.schema([("cases", pa.list_(_CASE)), ("trials", pa.list_(_TRIAL))])
_CASES_DDL = ("array<struct<case_id: long, parent_id: long, round: int, n: int, off: int, size: long, ranges: array<array<long>>, "
              "open: boolean, confirmed: boolean, apart: boolean>>")
_STEPS_DDL = (f"cases {_CASES_DDL}, trials array<struct<case_id: long, parent_case_id: long, round: int, kind: string, "
              "chunks: int, chunk_index: int, case_rows: long, trial_rows: long, failed: boolean>>")


@dataclass(frozen=True)
class GroupRules:
    """The rules of the search for one case, as far as known verdicts reach.

    ``without`` says whether complements are known for every cut of a case, or
    for its own one only.
    """
    splitter: Splitter
    first: bool
    min_size: int
    without: bool
    last_round: int | None

    def cuts(self, case: dict) -> list[int]:
        """Numbers of chunks into which a case is cut for its tests: its own, and those that it may come to next."""
        cuts = [*[1] * (not case["confirmed"]), case["n"]]
        while cuts[-1] < case["size"] and sum(cuts) + 2 * cuts[-1] <= CHUNKS_AHEAD:
            cuts.append(min(2 * cuts[-1], case["size"]))
        return cuts

    def chunks(self, case: dict) -> list[list[tuple[int, int]]]:
        return [self.splitter.bounds(case["size"], n) for n in self.cuts(case)]

    def parts(self, case: dict):
        """The case in parts that no cut divides: their ranges, and the chunk of each cut that holds them."""
        bounds, ranges = self.chunks(case), normalize(case["ranges"])
        ends = sorted({hi for cut in bounds for lo, hi in cut if hi > lo})
        at = [0] * len(bounds)
        for lo, hi in zip([0, *ends], ends):
            for i, cut in enumerate(bounds):
                while cut[at[i]][1] <= lo:
                    at[i] += 1
            yield {"case_id": case["case_id"], "ranges": slice_ranges(ranges, lo, hi), "chunks": list(at)}

    def trials(self, case: dict):
        """Every row set to test, for tests that must see its rows."""
        ranges = normalize(case["ranges"])
        for cut, bounds in enumerate(self.chunks(case)):
            for c, (lo, hi) in enumerate(bounds):
                keys = {"case_id": case["case_id"], "cut": cut, "chunk": c}
                if hi > lo:
                    yield keys | {"ranges": slice_ranges(ranges, lo, hi), "left_out": False}
                    if self._has_complement(case, cut, len(bounds)) and hi - lo < case["size"]:
                        yield keys | {"ranges": minus_ranges(ranges, lo, hi), "left_out": True}

    def _has_complement(self, case: dict, cut: int, n: int) -> bool:
        return n > 2 and (self.without or cut == int(not case["confirmed"]))

    def advance(self, row: dict, verdicts: list[dict]) -> dict:
        """Apply the rules to a case and to what comes of it, until they need another verdict."""
        ranges, known = normalize(row["ranges"]), {}
        failing = {(v["cut"], v["chunk"], v["left_out"]) for v in verdicts}
        for cut, bounds in enumerate(self.chunks(row)):
            for c, (lo, hi) in enumerate(bounds):
                if hi > lo:
                    known[slice_ranges(ranges, lo, hi)] = (cut, c, False) in failing
                    if self._has_complement(row, cut, len(bounds)):
                        known[minus_ranges(ranges, lo, hi)] = (cut, c, True) in failing
        cases, log = [], []

        def keep(case: Case, is_open: bool, apart: bool):
            cases.append({"case_id": case.case_id, "parent_id": case.parent_id, "round": case.home, "n": case.n, "off": case.off, "size": case.size,
                          "ranges": case.ranges, "open": is_open, "confirmed": True, "apart": apart})

        def read(case: Case, trials: list[Trial], number: int) -> list[Trial]:
            found = []
            for t in trials:
                t.failed = known[t.ranges]
                log.append({"case_id": case.case_id, "parent_case_id": case.parent_id, "round": number, "kind": t.kind,
                            "chunks": None if t.kind == "confirm" else case.n, "chunk_index": t.c, "case_rows": case.size,
                            "trial_rows": t.size, "failed": t.failed})
                if t.failed:
                    found.append(t)
                    if self.first:
                        break
            return found

        start = Case(row["case_id"], row["parent_id"], row["n"], row["off"], row["size"], ranges, row["round"])
        todo = [(start, row["apart"])]
        if not row["confirmed"] and not read(start, [Trial(start, "confirm", None, start.size, ranges=ranges)], 0):
            todo = []
        while todo:
            case, apart = todo.pop()
            if case.size <= self.min_size:
                keep(case, False, apart)
                continue
            chunks, comps = range_trials(self.splitter, case)
            some = any(known.get(t.ranges) for t in chunks)
            if (any(t.ranges not in known for t in [*chunks, *([] if some else comps)]) or case is not start and not apart
                    or self.last_round is not None and case.home >= self.last_round):
                keep(case, True, apart)
                continue
            number = case.home + 1

            def after(ranges: Ranges, n: int, off: int, size: int) -> Case:
                return Case(case_number(ranges, n), case.case_id, n, off, size, ranges, number)

            hits = read(case, chunks, number)
            todo += [(after(t.ranges, 2, 0, t.size), apart) for t in hits]
            if hits:
                continue
            hits = read(case, comps, number)
            todo += [(after(t.ranges, max(case.n - 1, 2), t.c if self.first else 0, t.size), self.first) for t in hits]
            if hits:
                continue
            if case.n < case.size:
                todo.append((after(case.ranges, min(2 * case.n, case.size), case.off, case.size), apart))
            else:  # no smaller row set fails
                keep(after(case.ranges, 0, 0, case.size), False, apart)
        return {"cases": cases, "trials": log}


def case_number(ranges: Ranges, n: int) -> int:
    """The id of a row set cut into ``n`` chunks: the same wherever it comes up."""
    return int.from_bytes(hashlib.blake2b(repr((ranges, n)).encode(), digest_size=8).digest(), "big") >> 1


class GroupMinimizer(Minimizer):
    """The same search with cases and trials in tables, from one case per group or from one for all rows.

    Cases that share no rows don't depend on each other, so the rules can run where a case lies. A stage is one
    job: it tests the chunks and complements of every open case, for its own cut
    and for finer ones that it may come to, and then each case goes through as
    many rounds as these verdicts allow. Halving a group of a million rows takes
    four stages instead of twenty rounds. The driver reads three counts a stage.

    If a test decides by ``measures``, rows are read once a stage and never
    copied: the smallest parts of a case are measured, and the verdict of any chunk
    or complement follows from them. For other tests rows are repeated for each
    row set that they are in.

    Cases overlap only after a complement failed; such cases go
    one round a stage, and those met before are dropped."""

    def _rules(self) -> GroupRules:
        return GroupRules(self.splitter, self.strategy == "first", self.min_size, self._measured, self.stop_after)

    @property
    def _measured(self) -> bool:
        return hasattr(self.test, "measures")

    def _steps(self, stage: int) -> DataFrame:
        return self.spark.read.schema(_STEPS_DDL).parquet(f"{self.folder}/stages/{stage:06d}")

    def _cases(self, state: SearchState, stage: int) -> DataFrame:
        """The cases after a stage, each once."""
        if state.trials[stage]["overlap"]:
            return self.spark.read.parquet(f"{self.folder}/distinct/{stage:06d}")
        return self._steps(stage).select(F.inline("cases"))

    def _rows_of(self, sets: DataFrame, few: bool = False) -> DataFrame:
        """The rows of each row set, with the set's columns but ``ranges``. Of ``few``, all are sent to every task."""
        spans = (sets.withColumn("_r", F.explode("ranges")).withColumn("_lo", F.col("_r")[0]).withColumn("_hi", F.col("_r")[1])
                 .withColumn("_bucket", F.explode(F.sequence(idiv(F.col("_lo"), GROUP_BUCKET), idiv(F.col("_hi") - 1, GROUP_BUCKET)))))
        spans = spans.drop("ranges", "_r")
        return (self.rows.withColumn("_bucket", idiv(F.col("pos"), GROUP_BUCKET)).join(F.broadcast(spans) if few else spans, "_bucket")
                .where((F.col("pos") >= F.col("_lo")) & (F.col("pos") < F.col("_hi"))).drop("_bucket", "_lo", "_hi"))

    def _failing_sets(self, cases: DataFrame, few: bool) -> DataFrame:
        """``case_id``, ``cut``, ``chunk`` and ``left_out`` of each chunk, or case without it, that fails."""
        rules = self._rules()
        columns = [("case_id", pa.int64()), ("ranges", pa.list_(pa.list_(pa.int64())))]
        if self._measured:
            make, ddl = rules.parts, "case_id long, ranges array<array<long>>, chunks array<int>"
            columns.append(("chunks", pa.list_(pa.int32())))
        else:
            make, ddl = rules.trials, "case_id long, ranges array<array<long>>, cut int, chunk int, left_out boolean"
            columns += [("cut", pa.int32()), ("chunk", pa.int32()), ("left_out", pa.bool_())]
        schema = pa.schema(columns)

        def sets(batches):
            for batch in batches:
                for case in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(list(make(case)), schema=schema)

        rows = self._rows_of(cases.mapInArrow(sets, ddl), few)
        keys = ["case_id", "cut", "chunk"]
        if not self._measured:
            return self.test.failing(rows.drop(*self.hidden), [*keys, "left_out"]).select(*keys, "left_out")
        # a group has few parts, so what follows is dealt by group and needs next to no other shuffle
        parts = (self.test.flags(rows.select("case_id", "chunks", "prefix", "item"), ["case_id", "chunks"])
                 .repartition("case_id", *["prefix"] * ("prefix" not in self.by)))
        chunks = self.test.merged(parts.select("*", F.posexplode("chunks").alias("cut", "chunk")), keys)
        return self.test.with_and_without(chunks, ["case_id", "cut"]).select(*keys, F.explode(F.filter(F.array(
            F.when(F.col("fails"), F.lit(False)), F.when(F.col("fails_without"), F.lit(True))), lambda x: x.isNotNull())).alias("left_out"))

    def _stage(self, state: SearchState) -> int:
        """Take all open cases further; returns how many are open then."""
        t0, rules = time.perf_counter(), self._rules()
        cases = self._cases(state, state.round - 1).where("open")
        verdicts = self._failing_sets(cases, state.tests <= BROADCAST_TRIAL_ROWS).groupBy("case_id").agg(F.collect_list(F.struct("cut", "chunk", "left_out")).alias("verdicts"))

        def advance(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pylist([rules.advance(row, row["verdicts"] or []) for row in batch.to_pylist()], schema=_STEPS)

        (cases.join(verdicts, "case_id", "left").mapInArrow(advance, _STEPS_DDL)
         .write.mode("overwrite").parquet(f"{self.folder}/stages/{state.round:06d}"))
        is_open = F.filter("cases", lambda c: c["open"])
        still_open, overlap, trials, rows = self._steps(state.round).agg(
            F.sum(F.size(is_open)), F.sum(F.size(F.filter("cases", lambda c: ~c["apart"]))), F.sum(F.size("trials")),
            F.sum(F.aggregate(is_open, F.lit(0).cast("long"), lambda total, c: total + c["size"]))).first()
        state.tests = self._spans(still_open or 0, rows or 0)
        state.trials.append({"overlap": bool(overlap), "elapsed_us": int((time.perf_counter() - t0) * 1e6 / max(trials or 0, 1))})
        return self._drop_met_before(state) if overlap else still_open or 0

    def _spans(self, cases: int, rows: int) -> int:
        """Bound on the rows that join the row sets of so many open cases with their buckets of rows."""
        if not self._measured:  # complements repeat them up to a chunk's number of times
            return cases * rows
        return 2 * cases * CHUNKS_AHEAD + 2 * rows // GROUP_BUCKET

    def _drop_met_before(self, state: SearchState) -> int:
        found = self._steps(state.round).select(F.inline("cases"))
        once = found.groupBy("case_id").agg(F.min(F.struct(*(c for c in found.columns if c != "case_id"))).alias("_c")).select("case_id", "_c.*")
        for earlier in range(state.round):
            if state.trials[earlier]["overlap"]:
                # a case that waits in a stopped search stays in its round and isn't met again
                before = self._cases(state, earlier).select(F.col("case_id").alias("_id"), F.col("round").alias("_round"))
                once = once.join(before, (F.col("case_id") == F.col("_id")) & (F.col("round") > F.col("_round")), "left_anti")
        once.write.mode("overwrite").parquet(f"{self.folder}/distinct/{state.round:06d}")
        return self._cases(state, state.round).where("open").count()

    def _start(self, state: SearchState, n: int) -> None:
        groups = self.rows.groupBy(*self.by).agg(F.min("pos").alias("lo"), (F.max("pos") + 1).alias("hi"))
        whole = F.struct(
            F.col("lo").alias("case_id"), F.lit(None).cast("long").alias("parent_id"), F.lit(0).alias("round"), F.lit(2).alias("n"),
            F.lit(0).alias("off"), (F.col("hi") - F.col("lo")).alias("size"), F.array(F.array("lo", "hi")).alias("ranges"),
            F.lit(True).alias("open"), F.lit(False).alias("confirmed"), F.lit(True).alias("apart"))
        groups.select(F.array(whole).cast(_CASES_DDL).alias("cases")).write.mode("overwrite").parquet(f"{self.folder}/stages/{0:06d}")
        state.trials.append({"overlap": False, "elapsed_us": 0})
        state.tests = self._spans(n, n)

    def run(self) -> "SearchResult":
        state = self._load()
        n = self._materialize_rows(state is not None)
        if state is None:
            state = SearchState()
            self._start(state, n)
            state.done = not n
        while not state.done:
            state.round += 1
            state.done = not self._stage(state)
            self._save(state)
            if not state.done and self.stop_after is not None:
                # cases go no further than this round, and overlapping ones one round a stage
                if not self._cases(state, state.round).where(F.col("open") & (F.col("round") < self.stop_after)).count():
                    raise SearchStopped(f"stopped after round {self.stop_after}; state in {self.folder}")
        return GroupResult(self, state)

    def found_rows(self, state: SearchState) -> DataFrame:
        """Rows of each cause with ``_trial``, the cause's case."""
        causes = reduce(DataFrame.unionByName, (self._cases(state, s).where("not open") for s in range(state.round + 1)))
        return self._rows_of(causes.select(F.col("case_id").alias("_trial"), "ranges"))

    def trial_log(self, state: SearchState) -> DataFrame:
        """The trials that the rules read, whatever else was tested with them."""
        parts = [self._steps(stage).select(F.inline("trials"), F.lit(t["elapsed_us"]).cast("long").alias("elapsed_us"))
                 for stage, t in enumerate(state.trials)]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], TRIAL_LOG_SCHEMA)


class SearchResult:
    """Causes and the trial log of a finished search."""

    def __init__(self, search: Minimizer, state: SearchState):
        self.search, self.state = search, state

    def _cause_rows(self) -> DataFrame | None:
        return self.search.cause_rows(self.state.causes) if self.state.causes else None

    def causes(self, retest: bool = True) -> DataFrame:
        """Distinct causes, one row per (cause, row), with ``cause_id``: the
        cause's keys ascending joined by '-'. With ``retest`` every cause is
        tested once more and only causes that still fail are kept."""
        s = self.search
        cols = list(s.source.columns)
        rows = self._cause_rows()
        if rows is None:
            return s.rows.select(F.lit(None).cast("string").alias("cause_id"), *cols).limit(0)
        ids = rows.groupBy("_trial").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.col(s.key))),
                                     lambda x: x.cast("string")), "-").alias("cause_id"))
        rows = rows.join(ids, "_trial")
        if retest:
            if hasattr(s.test, "failing"):
                bad = s.test.failing(rows.drop("cause_id", *s.hidden), ["_trial"])
                rows = rows.join(bad, "_trial", "left_semi")
            else:
                trials = sorted(int(r[0]) for r in rows.select("_trial").distinct().collect())
                keep = [t for t in trials if s.test(
                    rows.where(F.col("_trial") == t).drop("_trial", "cause_id", *s.hidden))]
                rows = rows.where(F.col("_trial").isin(keep))
        return rows.select("cause_id", *cols).dropDuplicates(["cause_id", s.key])

    def trials(self) -> DataFrame:
        return self.search.spark.createDataFrame(self.state.trials or [], TRIAL_LOG_SCHEMA)

    def report(self) -> DataFrame:
        """Per round and kind of trial: trials, failures, rows tested, cases."""
        return (self.trials().groupBy("round", "kind")
                .agg(F.count("*").alias("trials"),
                     F.sum(F.col("failed").cast("int")).alias("failed"),
                     F.sum("trial_rows").alias("rows_tested"),
                     F.countDistinct("case_id").alias("cases"),
                     F.sum("elapsed_us").alias("elapsed_us")))


class GroupResult(SearchResult):
    """Causes and the trial log of a search whose state is in tables."""

    def _cause_rows(self) -> DataFrame | None:
        return self.search.found_rows(self.state) if self.search.n_rows else None

    def trials(self) -> DataFrame:
        return self.search.trial_log(self.state)


def minimize(rows: DataFrame, test, splitter: Splitter | None = None, **kw) -> SearchResult:
    """Run a search with the engine its splitter needs."""
    splitter = splitter or EqualSplit()
    engine = Minimizer if splitter.contiguous else MembershipMinimizer
    if splitter.contiguous and kw.get("by") and kw.get("max_tests") is None and hasattr(test, "failing"):
        engine = GroupMinimizer
    return engine(rows, test, splitter, **kw).run()
