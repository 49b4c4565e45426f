"""The search against hand-made failing sets and against a plain Python
model of its rules on real traced rows; every cause is checked to fail and
to pass with any one row removed."""

import pytest
from pyspark.sql import functions as F

from culprit.functions.tokens import FAULT_TOKEN
from culprit.operators import candidates as C
from culprit.operators.failure import DifferentialTest, FaultTokenTest
from culprit.operators.minimize import (EqualSplit, GroupMinimizer, Minimizer, RandomSplit, RoundRobinSplit,
                                        WeightedSplit, minimize)
from culprit.operators.provenance import trace_back
from culprit.sources.tables import itemset_lines


class SetTest:
    """Fails a trial that holds every row of one of the given sets."""

    def __init__(self, sets):
        self.sets = [sorted(s) for s in sets]

    def failing(self, rows, keys):
        out = None
        for s in self.sets:
            hit = (rows.where(F.col("row_id").isin(s)).groupBy(*keys)
                   .agg(F.countDistinct("row_id").alias("k")).where(F.col("k") == len(s))
                   .select(*keys))
            out = hit if out is None else out.union(hit)
        if out is None:
            return rows.select(*keys).limit(0)
        return out.distinct()


class OnePassSetTest(SetTest):
    """The same test with one aggregation for all sets."""

    def failing(self, rows, keys):
        hits = rows.groupBy(*keys).agg(*(F.count_if(F.col("row_id").isin(s)).alias(f"k{i}") for i, s in enumerate(self.sets)))
        return hits.where(" or ".join(f"k{i} = {len(s)}" for i, s in enumerate(self.sets))).select(*keys)


def causes_of(result):
    rows = result.causes().collect()
    out = {}
    for r in rows:
        out.setdefault(r["cause_id"], set()).add(r["row_id"])
    return sorted(sorted(v) for v in out.values())


CASES = [
    ("input passes", 8, [], [], []),
    ("one row", 8, [{5}], [[5]], [[5]]),
    ("needs complements", 8, [{0, 7}], [[0, 7]], [[0, 7]]),
    ("two causes", 4, [{0, 1}, {2, 3}], [[0, 1]], [[0, 1], [2, 3]]),
    ("three rows must end", 8, [{0, 3, 6}], [[0, 3, 6]], [[0, 3, 6]]),
    ("equal rows by position", 3, [{0, 2}, {1, 2}], [[1, 2]], [[0, 2], [1, 2]]),
    ("cause across chunks is lost", 6, [{0, 1}, {2, 3}], [[0, 1]], [[0, 1]]),
]


@pytest.mark.parametrize("name,n,sets,first,every", CASES, ids=[c[0] for c in CASES])
def test_hand_made_cases(spark, name, n, sets, first, every):
    # Rows 0 and 1 share a value in one case: the search works on positions.
    rows = spark.createDataFrame([(i, "same" if i < 2 else f"v{i}") for i in range(n)],
                                 "row_id long, value string")
    assert causes_of(minimize(rows, SetTest(sets))) == first
    assert causes_of(minimize(rows, SetTest(sets), strategy="all")) == every


# -- a plain model of the rules over collected rows -------------------------

def fails(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], set()).add(r[2])
    return any(len(items) >= 2 and (FAULT_TOKEN in prefix.split(",") or FAULT_TOKEN in items)
               for prefix, items in groups.items())


def model_first(rows, chunk_of):
    s = sorted(rows)
    if not s or not fails(s):
        return []
    n, off = 2, 0
    while len(s) > 1:
        chunks = [[r for p, r in enumerate(s) if chunk_of(p, n, len(s)) == c] for c in range(n)]
        hit = [c for c in range(n) if 0 < len(chunks[c]) < len(s) and fails(chunks[c])]
        if hit:
            s, n, off = chunks[hit[0]], 2, 0
            continue
        order = [(j + off) % n for j in range(n)]
        comp = [c for c in order if 0 < len(chunks[c]) < len(s)
                and fails([r for r in s if r not in chunks[c]])]
        if comp:
            c = comp[0]
            s, n, off = [r for r in s if r not in chunks[c]], max(n - 1, 2), c
        elif n < len(s):
            n = min(2 * n, len(s))
        else:
            break
    return [r[0] for r in s]


def equal(p, n, size):
    return p * n // size


def round_robin(p, n, size):
    return p % n


def traced_rows(spark, d):
    t = trace_back(C.records(itemset_lines(spark, d)))
    return t, [(r["row_id"], r["prefix"], r["item"]) for r in t.collect()]


@pytest.mark.parametrize("splitter,chunk_of", [(EqualSplit(), equal),
                                              (RoundRobinSplit(), round_robin)],
                         ids=["equal", "round_robin"])
def test_first_branch_follows_the_rules(spark, sf001, splitter, chunk_of):
    df, rows = traced_rows(spark, sf001)
    got = causes_of(minimize(df, FaultTokenTest(), splitter))
    assert got == [sorted(model_first(rows, chunk_of))]


def one_minimal(cause, by_id):
    rows = [by_id[i] for i in cause]
    return fails(rows) and all(not fails([r for r in rows if r[0] != i]) for i in cause)


@pytest.mark.parametrize("kw", [dict(strategy="all"), dict(strategy="all", by=["prefix"]),
                                dict(splitter=RandomSplit(42)),
                                dict(splitter=WeightedSplit([1, 2, 5]))],
                         ids=["all", "all_by_prefix", "random", "weighted"])
def test_causes_are_one_minimal(spark, sf001, kw):
    df, rows = traced_rows(spark, sf001)
    by_id = {r[0]: r for r in rows}
    found = causes_of(minimize(df, FaultTokenTest(), **kw))
    assert found
    for cause in found:
        assert one_minimal(cause, by_id)
        assert len({by_id[i][1] for i in cause}) == 1


def test_random_split_is_reproducible(spark, sf001):
    df, _ = traced_rows(spark, sf001)
    a = causes_of(minimize(df, FaultTokenTest(), RandomSplit(42)))
    b = causes_of(minimize(df, FaultTokenTest(), RandomSplit(42)))
    assert a == b


def test_by_prefix_reaches_every_failing_prefix(spark, sf001):
    df, rows = traced_rows(spark, sf001)
    prefixes = {r[1] for r in rows}
    res = minimize(df, FaultTokenTest(), by=["prefix"])
    got = {r["prefix"] for r in res.causes().collect()}
    assert got == prefixes


@pytest.mark.parametrize("strategy", ["first", "all"])
def test_grouped_search_equals_one_without_tables(spark, strategy):
    rows = spark.createDataFrame([(i, i // 5) for i in range(20)], "row_id long, part int")
    test = OnePassSetTest([{0, 4}, {5, 6}, {8, 9}, {10}, {11, 14}])
    tables = minimize(rows, test, strategy=strategy, by=["part"])
    lists = Minimizer(rows, test, strategy=strategy, by=["part"]).run()
    assert causes_of(tables) == causes_of(lists) != []
    logs = [sorted(map(str, r.trials().drop("case_id", "parent_case_id", "elapsed_us").collect())) for r in (tables, lists)]
    assert logs[0] == logs[1]


class Unmeasured:
    """A test that must see the rows of every trial."""

    def __init__(self, test):
        self.failing = test.failing


@pytest.mark.parametrize("by", [[], ["prefix"]], ids=["one case", "by prefix"])
def test_measured_parts_give_the_verdicts_of_whole_row_sets(spark, by):
    lines = ["a,entryNumA", "a,x", "a,x", "b,entryNumA", "entryNumA,p", "c,x", "entryNumA,p", "entryNumA,q", "c,y", "a,z", "d,x", "d,entryNumA"]
    recs = spark.createDataFrame([(i, *x.split(",")) for i, x in enumerate(lines)], "row_id long, prefix string, item string")
    test = FaultTokenTest()
    lists = Minimizer(recs, test, strategy="all", by=by).run()
    tables = [GroupMinimizer(recs, t, strategy="all", by=by).run() for t in (test, Unmeasured(test))]
    logs = [sorted(map(str, r.trials().drop("case_id", "parent_case_id", "elapsed_us").collect())) for r in (lists, *tables)]
    assert logs[0] == logs[1] == logs[2]
    assert causes_of(lists) == causes_of(tables[0]) == causes_of(tables[1]) != []


def test_search_state_in_memory_does_not_grow_with_groups(spark):
    def state(groups):
        rows = spark.createDataFrame([(i, i // 2) for i in range(2 * groups)], "row_id long, part int")
        return minimize(rows, OnePassSetTest([{2 * g} for g in range(groups)]), by=["part"]).state
    few, many = state(2), state(12)
    assert [len(few.trials), len(few.causes), len(few.seen)] == [len(many.trials), len(many.causes), len(many.seen)]


def test_resume_gives_the_uninterrupted_causes(spark, sf001, tmp_path):
    from culprit.operators.minimize import SearchStopped
    df, _ = traced_rows(spark, sf001)
    folder = str(tmp_path / "search")
    with pytest.raises(SearchStopped):
        minimize(df, FaultTokenTest(), folder=folder, stop_after=3)
    resumed = causes_of(minimize(df, FaultTokenTest(), folder=folder, resumable=True))
    assert resumed == causes_of(minimize(df, FaultTokenTest()))


def test_tag_is_hidden_and_kept(spark, sf001):
    t = trace_back(C.records(itemset_lines(spark, sf001), keep=["tag"]))
    plain = causes_of(minimize(t.drop("tag"), FaultTokenTest()))
    tagged = minimize(t, FaultTokenTest(), hidden=["tag"]).causes()
    assert "tag" in tagged.columns
    assert sorted(sorted({r["row_id"] for r in tagged.collect()})) == plain[0]


def test_budget_is_enforced(spark, sf001):
    from culprit.operators.minimize import BudgetExhausted
    df, _ = traced_rows(spark, sf001)
    with pytest.raises(BudgetExhausted):
        minimize(df, FaultTokenTest(), max_tests=3)


def test_plain_test_gives_the_batched_causes(spark):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(8)], "row_id long, value string")

    def plain(df):
        ids = {r["row_id"] for r in df.select("row_id").collect()}
        return {0, 7} <= ids

    assert causes_of(minimize(rows, plain)) == [[0, 7]]
    assert causes_of(minimize(rows, plain)) == causes_of(minimize(rows, SetTest([{0, 7}])))


@pytest.mark.parametrize("strategy", ["first", "all"])
def test_trials_read_only_rows_of_failing_groups(spark, strategy):
    recs = spark.range(60).selectExpr("id row_id", "cast(id % 10 as string) prefix", "concat('x', id) item")
    test = DifferentialTest("x47", "y")
    every, traced = (minimize(recs, test, strategy=strategy, trace=trace) for trace in (False, True))
    assert {r["prefix"] for r in traced.search.tested.collect()} == {"7"}
    assert causes_of(traced) == causes_of(every) != []

    def log(found):
        return [{k: v for k, v in t.items() if k != "elapsed_us"} for t in found.state.trials]
    assert log(traced) == log(every)
