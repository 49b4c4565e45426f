SELECT request_id, count(DISTINCT case_id) FILTER (WHERE parent_case_id IS NULL)::BIGINT AS searches,
       max(round) AS max_round, min(trial_rows) FILTER (WHERE failed) AS smallest_failing_rows,
       count(*) FILTER (WHERE kind IN ('chunk', 'complement'))::BIGINT AS tests
FROM trials_d GROUP BY request_id
