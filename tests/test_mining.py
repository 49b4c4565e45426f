"""Itemset mining, spelling differences and failures by load day, against brute force."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from culprit import jobs
from culprit.operators import mining, spelling, suspects, trials
from culprit.operators.failure import FaultTokenTest
from culprit.plans.new_failures import localize_new_failures, new_failure_causes, unconfirmed
from helpers import duck

FAULT = "entryNumA"


def records_of(tables_dir):
    """``row_id, prefix, item, loaded_at`` of the lines, read without the library."""
    for row_id, line, at in duck(tables_dir).execute("SELECT row_id, line, loaded_at FROM itemset_lines").fetchall():
        line = line[:-1] if line is not None and line.endswith("\r") else line
        if line is not None and "," in line:
            yield row_id, *line.rsplit(",", 1), at


def candidates_of(pairs):
    groups = defaultdict(set)
    for prefix, item in pairs:
        groups[prefix].add(item)
    return {(p, *sorted(two, key=str.encode)) for p, items in groups.items() for two in combinations(items, 2)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_frequent_itemsets(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sets = [frozenset(t for t in f"{prefix},{item}".split(",") if t) for _, prefix, item, _ in records_of(folder)]
    level = {frozenset([t]): n for t, n in Counter(t for s in sets for t in s).items() if n >= 20}
    expected = {}
    while level:
        expected |= level
        larger = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        counted = Counter(c for s in sets for c in larger if c <= s)
        level = {c: n for c, n in counted.items() if n >= 20}
    got = jobs.frequent_itemsets(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.itemset, r.n_tokens, r.support) for r in got} == {
        (",".join(sorted(s, key=str.encode)), len(s), n) for s, n in expected.items()}


def test_sets_of_several_tokens_count_repeated_lines_but_not_repeated_tokens(spark, tmp_path):
    lines = ["b,a,c", "c,b,a\r", "a,a,b", "a,b,c", "a", None, ",", "d,a"]
    df = spark.createDataFrame([(1, line) for line in lines], "row_id long, line string")
    got = {r.itemset: r.support for r in mining.frequent_itemsets(df, 3, str(tmp_path)).collect()}
    assert got == {"a": 5, "b": 4, "c": 3, "a,b": 4, "a,c": 3, "b,c": 3, "a,b,c": 3}


def clean(text):
    text = unicodedata.normalize("NFKC", text).casefold()
    return "".join(c for c in text if not (c.isspace() and c not in "\x1c\x1d\x1e\x1f") and c != "​")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_spelling_impact(spark, request, tables):
    folder = request.getfixturevalue(tables)
    recs = [(p, i) for _, p, i, _ in records_of(folder)]
    original, merged = candidates_of(recs), candidates_of((clean(p), clean(i)) for p, i in recs)
    become = {(clean(p), *sorted((clean(a), clean(b)), key=str.encode)) for p, a, b in original}
    expected = {("missed", *c) for c in merged - become} | {("made_up", *c) for c in original if clean(c[1]) == clean(c[2])}
    got = [tuple(r) for r in jobs.token_spelling_impact(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_spellings_that_merge_prefixes_and_items(spark):
    # Full-width letters, a sharp s, wide and zero width spaces.
    rows = [("p", "x"), ("Ｐ", "y"), ("p", "X "), ("q", "straße"), ("q", "STRASSE​"), ("q", "z")]
    recs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, prefix string, item string")
    got = {tuple(r) for r in spelling.spelling_impact(spelling.with_cleaned(recs)).collect()}
    assert got == {("missed", "p", "x", "y"), ("made_up", "p", "X ", "x"), ("made_up", "q", "STRASSE​", "straße")}


def test_only_items_with_several_spellings_are_paired(spark, tmp_path):
    rows = [("p", "x"), ("P", "y"), ("p", "z"), ("q", "a"), ("q", "A"), ("q", "b"), ("r", "a"), ("r", "b"), ("", ""), ("", " "), ("s", "a"), ("s", "a")]
    recs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, prefix string, item string")
    spelling.with_cleaned(recs).write.parquet(f"{tmp_path}/items")
    got = spelling.spelling_impact(spark.read.parquet(f"{tmp_path}/items"))
    # All items are read to find these few, and never again.
    read = spark.read.parquet(*got.inputFiles()).select("prefix", "item")
    assert {tuple(r) for r in read.collect()} == {("p", "x"), ("P", "y"), ("p", "z"), ("q", "a"), ("q", "A"), ("", ""), ("", " ")}
    assert sorted(map(tuple, got.collect())) == [("made_up", "", "", " "), ("made_up", "q", "A", "a"), ("missed", "p", "x", "y"), ("missed", "p", "y", "z")]


def faulty(pairs):
    return {c for c in candidates_of(pairs) if FAULT in (*c[0].split(","), *c[1:])}


def check_causes(recs, got):
    """Every cause fails on top of earlier days, passes without any one row, and no new faulty candidate goes without one."""
    by_day, row_of = defaultdict(lambda: defaultdict(set)), {}
    for row_id, p, i, at in recs:
        day = at.astimezone(dt.timezone.utc).date()
        by_day[p][day].add(i)
        row_of[row_id, p, i] = day
    causes = defaultdict(list)
    for r in got:
        assert row_of[r.row_id, r.prefix, r.item] == r.load_day
        causes[r.load_day, r.prefix, r.cause_id].append((r.row_id, r.item))
    expected = set()
    for p, days in by_day.items():
        for day in days:
            before = {(p, i) for d, items in days.items() if d < day for i in items}
            if faulty(before | {(p, i) for i in days[day]}) - faulty(before):
                expected.add((day, p))
    assert {(day, p) for day, p, _ in causes} == expected
    for (day, p, cause_id), rows in causes.items():
        assert cause_id == "-".join(str(r) for r, _ in sorted(rows)) and len(rows) <= 2
        before = {(p, i) for d, items in by_day[p].items() if d < day for i in items}
        assert faulty(before | {(p, i) for _, i in rows}) - faulty(before)
        for left_out in rows:
            assert not faulty(before | {(p, i) for r, i in rows if r != left_out[0]}) - faulty(before)
    return expected


def test_new_failures_of_the_landing_lines(spark, sf001):
    assert check_causes(list(records_of(sf001)), jobs.localize_new_failures(spark, sf001).collect())


def test_new_failures_in_each_situation(spark, tmp_path):
    def at(day, hour=0):
        return dt.datetime(2026, 11, day, hour, tzinfo=dt.timezone.utc)
    rows = [("both", "a", at(1)), ("both", FAULT, at(1, 23)), ("later", "a", at(1)), ("later", FAULT, at(2)), ("later", "b", at(3)),
            ("first", FAULT, at(1)), ("first", "a", at(2)), ("first", "a", at(3)), (f"x,{FAULT}", "a", at(1)), (f"x,{FAULT}", "b", at(1)),
            (f"x,{FAULT}", "c", at(2)), (f"{FAULT},x", "a", at(1)), ("fine", "a", at(1)), ("fine", "b", at(2)), ("alone", FAULT, at(2))]
    recs = [(10 + i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(recs, "row_id long, prefix string, item string, loaded_at timestamp")
    expected = check_causes(recs, localize_new_failures(df, str(tmp_path)).collect())
    assert len(expected) == 6
    # A cause that needs no fault, and one with a row too many, are both caught when tested again.
    firsts = spark.read.parquet(f"{tmp_path}/first_days")
    wrong = new_failure_causes(firsts).limit(0).union(spark.sql(
        "SELECT date'2026-11-02', 'fine', array(struct(23L, 'b')) UNION ALL "
        "SELECT date'2026-11-02', 'later', array(struct(13L, 'entryNumA'), struct(99L, 'z'))"))
    assert unconfirmed(wrong, firsts).count() == 2


def test_branch_members_of_cases_in_a_circle(spark, tmp_path):
    log = spark.createDataFrame([(1, None), (2, 1), (3, 2), (2, 3), (4, 9)], "case_id long, parent_case_id long")
    got = sorted(map(tuple, trials.branch_members(log, str(tmp_path)).collect()))
    assert got == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3), (4, 4)]


def test_only_tokens_of_failing_groups_are_counted(spark, tmp_path):
    rows = [("a,b", FAULT), ("a,b", "x"), ("a,b", "x"), ("a", "x"), ("a", "y"), ("c", "z"), ("c", FAULT)]
    recs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, prefix string, item string")
    got = suspects.rank_suspect_tokens(recs, FaultTokenTest(FAULT), str(tmp_path))
    assert {r["token"]: (r["n_failing"], r["n_groups"]) for r in got.collect()} == {
        "a": (1, 2), "b": (1, 1), "x": (1, 2), "c": (1, 1), "z": (1, 1), FAULT: (2, 2)}
    # y, in no failing group, is left out before anything is counted
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/suspects").collect()} == {"a", "b", "x", "c", "z", FAULT}
