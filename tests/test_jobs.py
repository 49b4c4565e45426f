"""Behaviour of the writing jobs: streams restart without loss or repeats,
the incremental table does not depend on batching, the loader is
idempotent, and text round trips keep every writable line."""

import datetime as dt

from pyspark.sql import functions as F

from culprit import jobs
from culprit.operators import candidates as C
from culprit.sources import textio
from culprit.sources.tables import ITEMSET_LINES, itemset_lines
from culprit.streaming.candidates import alerts_with_times, stream_candidates, stream_faulty_outputs

T0 = dt.datetime(2026, 11, 1)


def lines_df(spark, rows):
    data = [(i, f"landing/itemsets/dt=2026-11-01/f{i % 2}.txt", i, line, None,
             T0 + dt.timedelta(hours=h)) for i, (line, h) in enumerate(rows)]
    return spark.createDataFrame(data, ITEMSET_LINES)


ROWS = [("a,b,c", 5), ("a,b,d", 1), ("a,b,entryNumA", 9), ("a,b,c", 0), ("x,y", 2),
        ("a,b,e\r", 3), (None, 4), ("", 4), ("nocomma", 4), (",p", 6), (",q", 7)]


def test_stream_restart_emits_each_candidate_once(spark, tmp_path):
    src = tmp_path / "lines"
    df = lines_df(spark, ROWS)
    df.where("row_id < 5").write.mode("append").parquet(str(src))
    out = str(tmp_path / "out")
    first = stream_candidates(spark, str(src), out)
    df.where("row_id >= 5").write.mode("append").parquet(str(src))
    second = stream_candidates(spark, str(src), out)
    expected = C.generate_candidates(C.records(df))
    got = second.groupBy("prefix", "item_a", "item_b").count()
    assert got.where("count > 1").count() == 0
    assert sorted(second.collect()) == sorted(expected.collect())
    assert first.count() < second.count()


def test_alerts_are_not_broadcast_because_their_files_are_small(spark, tmp_path, capsys):
    seen = spark.range(60).select(
        F.lit("entryNumA").alias("prefix"), F.format_string("i%02d", "id").alias("item"),
        F.lit(T0).alias("first_at"))
    a, b = (seen.select("prefix", F.col("item").alias(name)) for name in ("item_a", "item_b"))
    a.join(b, "prefix").where("item_a < item_b").write.parquet(str(tmp_path / "alerts"))
    got = alerts_with_times(spark.read.parquet(str(tmp_path / "alerts")), seen)
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert got.count() == 60 * 59 // 2


def test_alert_times_do_not_depend_on_arrival_order(spark, tmp_path):
    src = tmp_path / "lines"
    df = lines_df(spark, ROWS)
    # The late row (hour 0) for item c arrives in the second batch.
    df.where("row_id != 3").coalesce(1).write.mode("append").parquet(str(src))
    df.where("row_id = 3").coalesce(1).write.mode("append").parquet(str(src))
    got = {(r.prefix, r.item_a, r.item_b): r.first_seen_at
           for r in stream_faulty_outputs(spark, str(src), str(tmp_path / "o"), max_files=1).collect()}
    assert got[("a,b", "c", "entryNumA")] == T0 + dt.timedelta(hours=9)
    assert got[("a,b", "d", "entryNumA")] == T0 + dt.timedelta(hours=9)


def test_rendered_lines_are_written_compressed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: str(tmp_path / name))
    lines_df(spark, ROWS).write.parquet(str(tmp_path / "itemset_lines.parquet"))
    out = jobs.render_candidates(spark, str(tmp_path))
    assert list((tmp_path / "render_candidates" / "text").glob("*.txt.gz"))
    text = textio.read_lines(spark, str(tmp_path / "render_candidates" / "text"))
    assert sorted(r.line for r in text.collect()) == sorted(r.rendered for r in out.collect())


def test_text_round_trip_reports_line_breaks(spark, tmp_path):
    # Made-up lines for the test, two of them holding line breaks.
    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, "x\ry"), (4, "p\nq"), (5, "a,b"),
                                (6, "é,ｅ")], "row_id long, line string")
    bad = textio.write_lines(df, str(tmp_path / "t"), str(tmp_path / "r"))
    assert sorted(r.row_id for r in bad.collect()) == [3, 4]
    back = sorted(r.line for r in textio.read_lines(spark, str(tmp_path / "t")).collect())
    assert back == sorted(["a,b", "", "a,b", "é,ｅ"])


def test_search_progress_survives_restart_without_double_counting(spark, sf001, tmp_path):
    from culprit.operators.trials import TRIAL_COLUMNS
    from culprit.sources.tables import search_trials
    from culprit.streaming.progress import stream_search_progress
    log = search_trials(spark, sf001).select(*TRIAL_COLUMNS)
    src = str(tmp_path / "log")
    # Copies shipped twice land in both deliveries.
    log.where(F.pmod("case_id", F.lit(2)) == 0).write.mode("append").parquet(src)
    stream_search_progress(spark, src, str(tmp_path / "p"))
    log.write.mode("append").parquet(src)
    got = stream_search_progress(spark, src, str(tmp_path / "p"))
    d = log.distinct()
    expected = (d.groupBy("request_id")
                .agg(F.count("*").alias("trials"),
                     F.count_distinct(F.when(F.col("parent_case_id").isNull(), F.col("case_id")))
                     .alias("searches"), F.max("round").alias("last_round")))
    a = sorted((r.request_id, r.trials, r.searches, r.last_round) for r in got.collect())
    b = sorted((r.request_id, r.trials, r.searches, r.last_round) for r in expected.collect())
    assert a == b
