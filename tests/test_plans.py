"""Plan shape: one scan of the input, pruned columns, no Python in the hot
path, no group gathered into an array by candidate generation."""

from collections import defaultdict

from culprit import jobs
from culprit.operators import candidates as C
from culprit.operators.failure import CandidateDiffTest
from culprit.operators.provenance import trace_rows_forward, withdrawal_impact
from culprit.sources.tables import DEBUG_REQUESTS, ITEMSET_LINES, itemset_lines


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidates_scan_the_input_once(spark, sf001):
    plan = final_plan(C.generate_candidates(C.records(itemset_lines(spark, sf001)), hot_items=8))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    assert "collect_list" not in final


def test_scans_read_only_needed_columns(spark, sf001):
    plan = final_plan(jobs.has_failure(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_no_python_udfs_in_query_plans(spark, sf001):
    names = ["generate_candidates", "expand_pairs", "candidates_by_tag", "has_failure",
             "trace_forward", "stage_counts", "diff_outputs", "prefix_group_stats",
             "token_shape_violations", "late_lines", "search_report", "slowest_trials",
             "inject_faults", "evaluate_complements", "validate_debug_requests"]
    for n in names:
        plan = getattr(jobs, n)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, n


def test_pair_count_law(spark, sf001):
    recs = C.records(itemset_lines(spark, sf001))
    sizes = C.group_sizes(recs).selectExpr("sum(n_items * (n_items - 1) / 2)").first()[0]
    for h in (2, 8, 1000):
        assert C.generate_candidates(recs, hot_items=h).count() == sizes


def test_withdrawal_moves_items_once_to_where_they_are_paired(spark):
    # A group of 300 items, repeated rows, a null file, an item that two files have, a lone item and empty texts.
    rows = [("hot", str(i), "ab"[i % 3 == 0]) for i in range(300)] * 2 + [("hot", "1", "b"), ("p", "x", "a"), ("p", "x", "b"), ("p", "y", "b"),
                                                                        ("p", "z", None), ("q", "x", "a"), ("", "", "a"), ("", "x", "c")]
    recs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, prefix string, item string, source_file string")
    files = defaultdict(lambda: defaultdict(set))
    for prefix, item, file in rows:
        files[prefix][item] |= {file} - {None}
    expected = {(f, p, a, b) for p, items in files.items() for a in items for b in items if a < b
                for x in (a, b) if len(items[x]) == 1 for f in items[x]}
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "4k")  # the list of hot groups is smaller, the items are not
    try:
        lost = withdrawal_impact(recs)
        plan = lost._jdf.queryExecution().executedPlan().toString()
        got = [tuple(r) for r in lost.collect()]
    finally:
        spark.conf.set(threshold, before)
    assert len(got) == len(expected) and set(got) == expected
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("SortMergeJoin") == 1


def test_a_hot_group_is_traced_forward_on_many_join_keys(spark):
    recs = spark.range(200).selectExpr("id row_id", "'p' prefix", "cast(id as string) item")
    traced = trace_rows_forward(recs, recs.where("row_id < 2"))
    assert traced.count() == 2 * 200 * 199 // 2
    plan = traced._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in next(line for line in plan.splitlines() if "Join Inner" in line)
    spread = traced.selectExpr("pmod(xxhash64(item_a, item_b), 32) salt").groupBy("salt").count().collect()
    assert len(spread) == 32


def test_candidates_are_not_moved_on_the_way_to_the_next_step(spark, sf001):
    # Joins of what lies in the same cells: dealt items are shuffled and sorted, the pairs built from them never are.
    recs = C.records(itemset_lines(spark, sf001))
    for df in (C.next_level_candidates(recs), C.next_level_with_group_size(recs),
               trace_rows_forward(recs, recs.where("row_id < 50"))):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        joins = [i for i, line in enumerate(lines) if "Join" in line][:2]
        assert "item_a" in lines[joins[1]] and "item_b" in lines[joins[1]]
        assert not [line for line in lines[joins[0]:joins[1]] if "Exchange" in line or "Sort " in line]


def compared_rows(spark):
    recs = spark.range(6).selectExpr("id row_id", "'p' prefix", "cast(id as string) item")
    expected = [(a, b) for a in range(6) for b in range(a + 1, 6)][1:] + [(2, 3), (7, 8)]  # (0, 1) is missing
    return C.generate_candidates(recs), spark.createDataFrame(
        [("p", str(a), str(b)) for a, b in expected], "prefix string, item_a string, item_b string")


def holds_candidates(df):
    """Whether an aggregate or a sort holds single candidates after they are built."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    built = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line or "BroadcastHashJoin" in line)
    return any("Aggregate(" in line and "item_a" in line or "Sort [" in line for line in lines[:built])


def _requests(spark, *given):
    """Requests made up for the test; what isn't given is null."""
    rows = [tuple({"request_id": i, **r}.get(c) for c in DEBUG_REQUESTS.names) for i, r in enumerate(given)]
    return spark.createDataFrame(rows, DEBUG_REQUESTS)


def _landed(spark, *lines):
    return spark.createDataFrame([(i, "landing/a", i, line, i % 2, None) for i, line in enumerate(lines)], ITEMSET_LINES)
