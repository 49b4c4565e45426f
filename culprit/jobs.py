"""Ready-to-run jobs over a folder of the project's tables.

Every function takes a ``SparkSession`` and the folder holding
``itemset_lines.parquet`` and the other tables, and returns a DataFrame.
Jobs that write tables or text files write them into a new folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culprit.functions.tokens import (FAULT_TOKEN, REPLACEMENT_TOKEN, TRIGGER_TOKEN,
                                      WATCH_TOKEN, has_token, strip_cr)
from culprit.operators import candidates as C
from culprit.operators import compare, faults, failure, mining, profile, provenance, spelling, splits, suspects, trials
from culprit.operators.minimize import EqualSplit, RandomSplit, RoundRobinSplit, minimize
from culprit.plans import candidates_job as CJ
from culprit.plans import localize as L
from culprit.plans import requests as R
from culprit.plans.new_failures import localize_new_failures as new_failures
from culprit.plans.upsert import incremental_candidates
from culprit.runtime import run_folder
from culprit.sources import tables as T
from culprit.sources import textio
from culprit.streaming import candidates as SC
from culprit.streaming import progress as SP


def _lines(spark, d):
    return T.itemset_lines(spark, d)


def _recs(spark, d, keep=()):
    return C.records(_lines(spark, d), keep=list(keep))


def _cands(spark, d):
    return C.generate_candidates(_recs(spark, d))


def _traced(spark, d, keep=()):
    return provenance.trace_back(_recs(spark, d, keep))


# -- scans and records -------------------------------------------------------

def scan_lines(spark: SparkSession, d: str) -> DataFrame:
    """Raw lines with their row ids, one trailing carriage return removed."""
    return _lines(spark, d).select("row_id", "source_file", "line_no",
                                   strip_cr("line").alias("line"))


def filter_well_formed(spark, d):
    return C.well_formed(_lines(spark, d))


def split_prefix_item(spark, d):
    return _recs(spark, d)


def group_items(spark, d):
    return C.group_items(_recs(spark, d)).select(
        "prefix", "items", F.col("n_records").cast("bigint"))


def distinct_sorted_items(spark, d):
    return C.distinct_sorted_items(_recs(spark, d))


def concat_items(spark, d):
    return C.concat_items(_recs(spark, d))


def filter_joinable_groups(spark, d):
    return C.filter_joinable_groups(_recs(spark, d))


def expand_pairs(spark, d):
    return C.expand_pairs(_recs(spark, d))


def generate_candidates(spark, d):
    return _cands(spark, d)


def next_level_candidates(spark, d):
    return C.next_level_candidates(_recs(spark, d))


def frequent_itemsets(spark, d):
    """Token sets of any size that at least 20 lines hold."""
    return mining.frequent_itemsets(_lines(spark, d), 20, run_folder(spark, "frequent_itemsets"))


def next_level_by_group_limit(spark, d):
    """(k+2)-item candidates with their group's size, to select by it."""
    return C.next_level_with_group_size(_recs(spark, d)).select(
        "prefix", "item_a", "item_b", "group_items")


def candidates_by_tag(spark, d):
    return C.generate_candidates(_recs(spark, d, ["tag"]), keys=["tag"])


def with_output_ids(spark, d):
    return C.with_output_ids(_cands(spark, d))


def render_candidates(spark, d):
    """Rendered candidate lines; they are also written as gzipped text files (lines
    holding a line break are set apart, as text cannot hold them)."""
    folder = run_folder(spark, "render_candidates")
    C.render_candidates(_cands(spark, d)).write.mode("overwrite").parquet(f"{folder}/table", compression="zstd")
    out = spark.read.parquet(f"{folder}/table")
    textio.write_lines(out.withColumnRenamed("rendered", "line"), f"{folder}/text",
                       f"{folder}/not_written", "gzip")
    return out


def candidates_job(spark, d):
    return CJ.run_candidates_job(_lines(spark, d), run_folder(spark, "candidates_job"))


def ingest_itemset_lines(spark, d):
    return CJ.ingest_lines(_lines(spark, d), run_folder(spark, "ingest_itemset_lines"))


def candidates_incremental_upsert(spark, d):
    return incremental_candidates(_lines(spark, d), run_folder(spark, "candidates_upsert"))


# -- faults, marks, the planted bug -----------------------------------------

def filter_faulty_outputs(spark, d):
    return faults.faulty_candidates(_recs(spark, d), FAULT_TOKEN)


def mark_outputs(spark, d):
    return faults.mark_outputs(_cands(spark, d), WATCH_TOKEN)


def filter_marked_outputs(spark, d):
    return faults.filter_marked_outputs(_cands(spark, d), WATCH_TOKEN)


def has_failure(spark, d):
    return failure.has_failure(_recs(spark, d), FAULT_TOKEN)


def failing_files(spark, d):
    return failure.failing_files(_lines(spark, d), FAULT_TOKEN)


def faulty_lines_by_file(spark, d):
    lines = _lines(spark, d)
    hit = has_token(strip_cr("line"), FAULT_TOKEN)
    return (lines.groupBy("source_file")
            .agg(F.count("*").cast("bigint").alias("n_rows"),
                 F.sum(F.coalesce(hit, F.lit(False)).cast("long")).alias("n_fault_lines"))
            .withColumn("share", F.col("n_fault_lines") / F.col("n_rows")))


def mutate_candidates(spark, d):
    return faults.mutate_candidates(_cands(spark, d), TRIGGER_TOKEN, REPLACEMENT_TOKEN)


def planted_bug_diff(spark, d):
    traced = provenance.trace_back(_recs(spark, d),
                                   failure.DifferentialTest(TRIGGER_TOKEN, REPLACEMENT_TOKEN))
    return compare.planted_bug_diff(C.generate_candidates(traced), TRIGGER_TOKEN, REPLACEMENT_TOKEN)


def inject_faults(spark, d):
    """The whole input with faults planted, written as text files; returns the
    rows with hit flags. Lines that no text file can hold go to a table of their own."""
    folder = run_folder(spark, "inject_faults")
    out = faults.inject_faults(_lines(spark, d), 0.001, "42", FAULT_TOKEN)
    out.write.mode("overwrite").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    textio.write_lines(rows, f"{folder}/faulty_lines", f"{folder}/rejected_lines")
    return rows


def fault_detection_recall(spark, d):
    """Share of planted faults that the trace step reaches."""
    injected = faults.inject_faults(_lines(spark, d), 0.001, "42", FAULT_TOKEN)
    traced = provenance.trace_back(C.records(injected, cleaned=True)).select(
        "row_id", F.lit(True).alias("_traced"))
    flagged = injected.where("hit").join(traced, "row_id", "left")
    return (flagged.agg(F.count("*").cast("bigint").alias("injected"),
                        F.count("_traced").cast("bigint").alias("reached"))
            .withColumn("recall", F.when(F.col("injected") > 0,
                                         F.col("reached") / F.col("injected"))))


# -- comparisons with the legacy output --------------------------------------

def scan_expected(spark, d):
    """Expected candidates; rejected legacy lines are written apart with reasons."""
    exp = T.expected_lines(spark, d)
    textio.expected_parse_errors(exp).write.mode("overwrite").parquet(
        run_folder(spark, "scan_expected") + "/rejected")
    return textio.scan_expected(exp)


def expected_parse_errors(spark, d):
    return textio.expected_parse_errors(T.expected_lines(spark, d))


def diff_outputs(spark, d):
    exp = textio.scan_expected(T.expected_lines(spark, d))
    return compare.diff_outputs(_cands(spark, d), exp)


def diff_summary_by_prefix(spark, d):
    exp = textio.scan_expected(T.expected_lines(spark, d))
    return compare.diff_summary_by_prefix(_cands(spark, d), exp)


def write_lines(spark, d):
    """Lines written to text files and read back."""
    folder = run_folder(spark, "write_lines")
    lines = C.clean_lines(_lines(spark, d)).select("row_id", "line")
    textio.write_lines(lines, f"{folder}/text", f"{folder}/rejected")
    return textio.read_lines(spark, f"{folder}/text")


# -- provenance --------------------------------------------------------------

def lineage_edges(spark, d):
    recs = _recs(spark, d)
    return provenance.lineage_edges(recs, C.generate_candidates(recs))


def trace_back(spark, d):
    """Traced rows; their lines are also written as text files."""
    folder = run_folder(spark, "trace_back")
    traced = _traced(spark, d, ["line"]).select("row_id", "line", "prefix", "item")
    traced.write.mode("overwrite").parquet(f"{folder}/traced")
    out = spark.read.parquet(f"{folder}/traced")
    textio.write_lines(out, f"{folder}/traced_lines", f"{folder}/not_written")
    return out


def trace_step_back(spark, d):
    return provenance.trace_step_back(_recs(spark, d), FAULT_TOKEN)


def trace_forward(spark, d):
    return provenance.trace_forward(_recs(spark, d, ["line"]), FAULT_TOKEN)


def trace_picked_outputs(spark, d):
    """Records behind the legacy job's outputs; outputs that are no candidate
    of the current lines are written apart."""
    recs = _recs(spark, d)
    picks = textio.scan_expected(T.expected_lines(spark, d)).select("prefix", "item_a", "item_b").distinct()
    folder = run_folder(spark, "trace_picked_outputs")
    provenance.matched_picks(recs, picks).write.parquet(f"{folder}/matched")
    matched = spark.read.parquet(f"{folder}/matched")
    picks.exceptAll(matched).write.parquet(f"{folder}/unmatched")
    return provenance.trace_picked(recs, matched).select(
        "row_id", "prefix", "item", "n_picks", "in_pick")


def trace_back_with_filter(spark, d):
    """From the legacy job's outputs back to their groups, and from those that
    also give other candidates on to the records. The groups are written before
    they are filtered."""
    recs = _recs(spark, d)
    picks = textio.scan_expected(T.expected_lines(spark, d))
    folder = run_folder(spark, "trace_back_with_filter")
    provenance.picked_groups(recs, provenance.matched_picks(recs, picks)).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return provenance.trace_groups_back(recs, groups.where("n_outputs > n_chosen")).select(
        "row_id", "prefix", "item", "n_chosen", "n_outputs")


def withdrawn_file_impact(spark, d):
    """Per landing file, the candidates that would vanish without it."""
    return provenance.withdrawal_impact(_recs(spark, d, ["source_file"]))


def explain_missing_outputs(spark, d):
    """Outputs of the legacy job that the current lines don't yield, and why."""
    return compare.explain_missing(_recs(spark, d), textio.scan_expected(T.expected_lines(spark, d)))


def rank_suspect_tokens(spark, d):
    """Tokens by how closely they go with the groups that the planted bug changes."""
    return suspects.rank_suspect_tokens(
        _recs(spark, d), failure.DifferentialTest(TRIGGER_TOKEN, REPLACEMENT_TOKEN),
        run_folder(spark, "rank_suspect_tokens"))


def quarantine_failing_lines(spark, d):
    """Lines to set aside so that the rest passes. They are written, and so are
    the candidates of the rest once it is tested."""
    folder = run_folder(spark, "quarantine_failing_lines")
    lines = _lines(spark, d)
    test = failure.FaultTokenTest(FAULT_TOKEN)
    raw = lines.select("row_id", "source_file", F.col("line").alias("raw"), "line")
    (suspects.rows_to_set_aside(C.records(raw, keep=["source_file", "raw"]), test)
     .select("row_id", "source_file", F.col("raw").alias("line"), "prefix", "item")
     .write.parquet(f"{folder}/set_aside"))
    aside = spark.read.parquet(f"{folder}/set_aside")
    rest = C.records(lines).join(aside.select("row_id"), "row_id", "left_anti")
    if test(rest):
        raise RuntimeError(f"the input still fails without the lines in {folder}/set_aside")
    C.generate_candidates(rest).write.parquet(f"{folder}/candidates")
    return aside


def stage_counts(spark, d):
    lines = _lines(spark, d)
    return provenance.stage_counts(lines, C.records(lines), FAULT_TOKEN)


# -- positions and splits ------------------------------------------------------

def with_position(spark, d):
    return splits.with_position(_lines(spark, d).select("row_id"))


def _positioned_traced(spark, d):
    t = _traced(spark, d).select("row_id")
    folder = run_folder(spark, "positioned")
    splits.with_position(t).write.mode("overwrite").parquet(folder)
    p = spark.read.parquet(folder)
    return p, p.count()


def split_equal(spark, d):
    p, n = _positioned_traced(spark, d)
    return splits.split_equal(p, 4, n).select("row_id", "chunk")


def split_weighted(spark, d):
    p, n = _positioned_traced(spark, d)
    return splits.split_weighted(p, [1, 2, 5], n).select("row_id", "chunk")


def split_random(spark, d):
    return splits.split_random(_traced(spark, d).select("row_id"), 4, "42:split")


def chunk_complement(spark, d):
    p, n = _positioned_traced(spark, d)
    return splits.chunk_complement(splits.split_equal(p, 4, n), 1).select("row_id", "chunk")


def evaluate_chunks(spark, d):
    """Each of 16 equal chunks of the traced rows, tested alone."""
    t = _traced(spark, d)
    folder = run_folder(spark, "evaluate_chunks")
    splits.with_position(t).write.mode("overwrite").parquet(folder)
    p = spark.read.parquet(folder)
    n = p.count()
    ch = splits.split_equal(p, 16, n)
    test = failure.FaultTokenTest(FAULT_TOKEN)
    bad = test.failing(ch, ["chunk"]).withColumn("failed", F.lit(True))
    return (ch.groupBy("chunk").agg(F.count("*").cast("bigint").alias("n_rows"))
            .join(bad, "chunk", "left")
            .select("chunk", "n_rows", F.coalesce("failed", F.lit(False)).alias("failed")))


def evaluate_complements(spark, d):
    """Per failing prefix, its traced rows without each of min(4, s) chunks."""
    p = splits.with_position(_traced(spark, d), ["prefix", "row_id"])
    starts = p.groupBy("prefix").agg(F.min("pos").alias("_first"), F.count("*").alias("size"))
    chunk = splits.equal_chunk(F.col("pos") - F.col("_first"), F.least(F.lit(4), F.col("size")), F.col("size"))
    test = failure.FaultTokenTest(FAULT_TOKEN)
    chunks = test.flags(p.join(starts, "prefix").withColumn("chunk", chunk), ["chunk", "size"])
    n = F.least(F.lit(4), F.col("size"))

    def start(c):  # first position of a chunk
        return splits.idiv(c * F.col("size") + n - 1, n)

    return test.with_and_without(chunks, ["prefix", "size"]).select(
        "prefix", "chunk", (F.col("size") - start(F.col("chunk") + 1) + start(F.col("chunk"))).alias("n_rows"),
        F.col("fails_without").alias("failed"))


# -- minimisation ----------------------------------------------------------------

def _causes(result, cols=("cause_id", "row_id")):
    """Causes of a search; its per-round report is written next to its rows."""
    result.report().write.mode("overwrite").parquet(f"{result.search.folder}/report")
    return result.causes().select(*cols)


def minimize_first(spark, d):
    return _causes(minimize(_traced(spark, d), failure.FaultTokenTest(FAULT_TOKEN)))


def minimize_tagged(spark, d):
    res = minimize(_traced(spark, d, ["tag"]), failure.FaultTokenTest(FAULT_TOKEN),
                   hidden=["tag"])
    return _causes(res, ("cause_id", "row_id", "tag"))


def minimize_all(spark, d):
    return _causes(minimize(_traced(spark, d), failure.FaultTokenTest(FAULT_TOKEN),
                            strategy="all"))


def minimize_by_prefix(spark, d):
    return _causes(minimize(_traced(spark, d), failure.FaultTokenTest(FAULT_TOKEN),
                            by=["prefix"]), ("cause_id", "row_id", "prefix"))


def minimize_random_split(spark, d):
    return _causes(minimize(_traced(spark, d), failure.FaultTokenTest(FAULT_TOKEN),
                            RandomSplit(42)))


def minimize_membership_all(spark, d):
    """Every failing subset of randomly cut traced rows is followed."""
    return _causes(minimize(_traced(spark, d), failure.FaultTokenTest(FAULT_TOKEN),
                            RandomSplit(42), strategy="all"))


def custom_split(spark, d):
    return _causes(minimize(_traced(spark, d), failure.FaultTokenTest(FAULT_TOKEN),
                            RoundRobinSplit()))


def custom_test(spark, d):
    """First-branch search with a user test: the planted-bug job's output,
    compared as a multiset, differs from the correct job's."""
    recs = _recs(spark, d)
    rows = provenance.trace_back(recs, failure.DifferentialTest(TRIGGER_TOKEN, REPLACEMENT_TOKEN))
    test = failure.CandidateDiffTest(
        lambda c: faults.mutate_candidates(c, TRIGGER_TOKEN, REPLACEMENT_TOKEN))
    return _causes(minimize(rows, test, EqualSplit()))


def localize_faults(spark, d):
    res = L.localize_faults(_lines(spark, d), run_folder(spark, "localize_faults"))
    return res.causes.drop("line")


def localize_new_failures(spark, d):
    """Per load day, the new rows behind faulty outputs that earlier input didn't give."""
    return new_failures(_recs(spark, d, ["loaded_at"]), run_folder(spark, "localize_new_failures"))


def localize_text_files(spark, d):
    """Causes found in a folder of text files, here the landing lines written as such."""
    folder = run_folder(spark, "localize_text_files")
    textio.write_lines(C.clean_lines(_lines(spark, d)), f"{folder}/text", f"{folder}/not_written")
    return L.localize_text(spark, f"{folder}/text", folder).causes.select("cause_id", "row_id", "line")


def localize_untraced(spark, d):
    res = L.localize_untraced(_lines(spark, d), failure.FaultTokenTest(FAULT_TOKEN),
                              run_folder(spark, "localize_untraced"))
    return res.causes


def localize_marked(spark, d):
    res = L.localize_marked(_lines(spark, d), run_folder(spark, "localize_marked"))
    return res.causes.drop("line")


def differential_localize(spark, d):
    res = L.differential_localize(_lines(spark, d), run_folder(spark, "differential_localize"))
    return res.causes


def resume_localize_after_stop(spark, d):
    return L.resume_after_stop(_lines(spark, d), run_folder(spark, "resume_localize")).causes.drop("line")


def validate_debug_requests(spark, d):
    """Verdict per request; rejected requests are written with their reasons."""
    v = R.validate_debug_requests(T.debug_requests(spark, d))
    v.where(F.col("status") == "rejected").write.mode("overwrite").parquet(
        run_folder(spark, "validate_debug_requests") + "/rejected")
    return v


def run_debug_requests(spark, d):
    return R.run_debug_requests(T.debug_requests(spark, d), _lines(spark, d),
                                run_folder(spark, "run_debug_requests"))


def localize_report(spark, d):
    return R.localize_report(T.debug_requests(spark, d), _lines(spark, d),
                             run_folder(spark, "localize_report"))


# -- profiles ----------------------------------------------------------------

def hot_prefixes(spark, d):
    return profile.hot_prefixes(_recs(spark, d), 10)


def prefix_group_stats(spark, d):
    return profile.prefix_group_stats(_recs(spark, d))


def approx_candidate_count(spark, d):
    return profile.approx_candidate_count(_recs(spark, d))


def approx_distinct_tokens(spark, d):
    return profile.approx_distinct_tokens(_lines(spark, d))


def record_width_profile(spark, d):
    return profile.record_width_profile(_lines(spark, d))


def token_shape_violations(spark, d):
    return profile.token_shape_violations(_lines(spark, d), FAULT_TOKEN)


def token_spelling_impact(spark, d):
    """Candidates missed or made up because one token is spelled in several ways."""
    folder = run_folder(spark, "token_spelling_impact")
    spelling.with_cleaned(_recs(spark, d)).write.parquet(folder)
    return spelling.spelling_impact(spark.read.parquet(folder))


def duplicate_lines(spark, d):
    return profile.duplicate_lines(_lines(spark, d))


def redelivered_lines(spark, d):
    return profile.redelivered_lines(_lines(spark, d))


def late_lines(spark, d):
    return profile.late_lines(_lines(spark, d), 48)


# -- the trial log -----------------------------------------------------------------

def search_report(spark, d):
    return trials.search_report(T.search_trials(spark, d))


def trial_log_dedupe(spark, d):
    return trials.trial_log_dedupe(T.search_trials(spark, d))


def slowest_trials(spark, d):
    return trials.slowest_trials(T.search_trials(spark, d), 3)


def approx_trial_latency_percentiles(spark, d):
    return trials.approx_trial_latency_percentiles(T.search_trials(spark, d))


def search_depth_per_request(spark, d):
    return trials.search_depth_per_request(T.search_trials(spark, d))


def search_cost_by_branch(spark, d):
    """Trials and time of each case and everything cut from it."""
    return trials.search_cost_by_branch(T.search_trials(spark, d), run_folder(spark, "search_cost_by_branch"))


def requests_without_trials(spark, d):
    return trials.requests_without_trials(T.debug_requests(spark, d), T.search_trials(spark, d))


def orphan_trials(spark, d):
    return trials.orphan_trials(T.debug_requests(spark, d), T.search_trials(spark, d))


def host_trial_stats(spark, d):
    return trials.host_trial_stats(T.search_trials(spark, d))


# -- streams -------------------------------------------------------------------------

def stream_candidates(spark, d):
    return SC.stream_candidates(spark, T.table_path(d, "itemset_lines"),
                                run_folder(spark, "stream_candidates"))


def stream_faulty_outputs(spark, d):
    return SC.stream_faulty_outputs(spark, T.table_path(d, "itemset_lines"),
                                    run_folder(spark, "stream_faulty_outputs"), FAULT_TOKEN)


def stream_search_progress(spark, d):
    return SP.stream_search_progress(spark, T.table_path(d, "search_trials"),
                                     run_folder(spark, "stream_search_progress"))


def candidate_skew_plan(spark, d):
    """Groups the candidate job spreads over several join keys, and how."""
    return profile.candidate_skew_plan(_recs(spark, d))
