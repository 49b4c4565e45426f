"""Sketch-based estimates stay within their stated error of exact values."""

import pytest

from culprit import jobs
from culprit.operators.profile import approx_candidate_count
from culprit.sql import reference_sql
from helpers import duck


def exact(con, select):
    sql = reference_sql("records").replace("SELECT row_id, prefix, item FROM records", select)
    return con.execute(sql).fetchall()[0][0]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_estimates_within_five_percent(spark, sf001, odd, which):
    d = sf001 if which == "sf0.001" else odd
    con = duck(d)
    c = exact(con, "SELECT count(*) FROM candidates")
    t = exact(con, "SELECT count(DISTINCT t) FROM (SELECT unnest(string_split(l, ',')) AS t "
                   "FROM lines WHERE l IS NOT NULL)")
    assert abs(jobs.approx_candidate_count(spark, d).first()[0] - c) <= 0.05 * c
    assert abs(jobs.approx_distinct_tokens(spark, d).first()[0] - t) <= 0.05 * t


def test_percentile_ranks_within_one_percent(spark, sf001):
    con = duck(sf001)
    vals = {}
    for kind, v in con.execute("SELECT kind, elapsed_us FROM (SELECT DISTINCT * FROM search_trials) "
                               "WHERE elapsed_us IS NOT NULL").fetchall():
        vals.setdefault(kind, []).append(v)
    for r in jobs.approx_trial_latency_percentiles(spark, sf001).collect():
        v = sorted(vals[r.kind])
        n = len(v)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_estimate_is_zero_only_without_pairs(spark):
    recs = spark.range(4000).selectExpr("id row_id", "cast(id div 2 as string) prefix", "cast(id as string) item")
    # a coarse sketch takes the two items of some groups for one
    assert approx_candidate_count(recs, rsd=0.3).first()[0] >= 2000
    assert approx_candidate_count(recs.dropDuplicates(["prefix"])).first()[0] == 0


def test_small_groups_are_counted_exactly_by_any_sketch(spark):
    recs = spark.range(10_000).selectExpr("id row_id", "cast(id div 5 as string) prefix", "cast(id as string) item")
    assert approx_candidate_count(recs, rsd=0.3).first()[0] == 2000 * 10
