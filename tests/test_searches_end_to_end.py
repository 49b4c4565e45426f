"""The localisation jobs on hand-made lines with known causes, the counts that
searches report, and the files that the jobs must write."""

import pytest
from pyspark.sql import functions as F

from culprit.functions.tokens import TRIGGER_TOKEN, WATCH_TOKEN
from culprit.operators import candidates as C
from culprit.operators import minimize as M
from culprit.operators.failure import CandidateDiffTest, DifferentialTest, FaultTokenTest
from culprit.operators.suspects import rows_to_set_aside
from test_jobs import lines_df
from test_minimize import SetTest, causes_of

# Row ids are the places in this list.
LINES = ["a,entryNumA", "a,x", "a,x", "b,entryNumA", "entryNumA,p", "entryNumA,q", "c,x", "c,y",
         f"d,{TRIGGER_TOKEN}", "d,a", f"{WATCH_TOKEN},m", f"{WATCH_TOKEN},n", None, "", "e,entryNumA\r\r", "e,f"]
FAULTY = {(0, 1), (0, 2), (4, 5)}


@pytest.fixture(scope="module")
def lines(spark):
    return lines_df(spark, [(line, 0) for line in LINES]).cache()


def found(localization):
    by = {}
    for r in localization.causes.collect():
        by.setdefault(r.cause_id, []).append(r.row_id)
    return {tuple(sorted(v)) for v in by.values()}


@pytest.mark.parametrize("strategy", ["first", "all"])
@pytest.mark.parametrize("sets", [[{5}], [{0, 63}], [{3, 4}, {40, 50}]])
def test_counts_do_not_depend_on_tests_run_ahead(spark, monkeypatch, strategy, sets):
    rows = spark.range(64).withColumnRenamed("id", "row_id")

    def run(**kw):
        res = M.minimize(rows, SetTest(sets), strategy=strategy, **kw)
        log = [{k: v for k, v in t.items() if k != "elapsed_us"} for t in res.state.trials]
        return causes_of(res), log

    ahead = run()
    needed = len(ahead[1])
    assert run(max_tests=needed) == ahead
    monkeypatch.setattr(M, "COMBINE_ROWS", 0)
    assert run(max_tests=needed) == ahead
    with pytest.raises(M.BudgetExhausted):
        run(max_tests=needed - 1)


def test_causes_found_before_a_budget_runs_out_are_kept(spark):
    rows = spark.range(16).withColumnRenamed("id", "row_id")
    test = SetTest([{0}, {9, 14}])
    needed = len(M.minimize(rows, test, strategy="all").state.trials)
    with pytest.raises(M.BudgetExhausted) as e:
        M.minimize(rows, test, strategy="all", max_tests=needed - 1)
    assert [0] in causes_of(e.value.result)


def test_rows_set_aside_are_irreducible(lines):
    recs, test = C.records(lines), FaultTokenTest()
    aside = {r.row_id for r in rows_to_set_aside(recs, test).collect()}
    assert aside == {0, 5}
    assert not test(recs.where(~F.col("row_id").isin(*aside)))
    for back in aside:
        assert test(recs.where(~F.col("row_id").isin(*(aside - {back}))))


def test_group_size_travels_with_next_level(spark):
    recs = spark.createDataFrame([(i, "p", x) for i, x in enumerate("abcda")] + [(9, "q", "a")],
                                 "row_id long, prefix string, item string")
    got = {(r.prefix, r.item_a, r.item_b, r.group_items) for r in C.next_level_with_group_size(recs).collect()}
    assert got == {("p,a", "b", "c", 4), ("p,a", "b", "d", 4), ("p,a", "c", "d", 4), ("p,b", "c", "d", 4)}


def test_random_cuts_follow_each_row_set_once(spark):
    rows = spark.range(8).withColumnRenamed("id", "row_id")
    res = M.minimize(rows, SetTest([{1, 4, 6}]), M.RandomSplit(42), strategy="all")
    assert causes_of(res) == [[1, 4, 6]]
    followed = {t["case_id"] for t in res.state.trials if t["kind"] != "confirm"}
    assert len(followed) < 60
