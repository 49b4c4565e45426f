SELECT request_id, count(*)::BIGINT AS trials, count(*) FILTER (WHERE failed)::BIGINT AS failed_trials,
       count(*) FILTER (WHERE failed IS NULL)::BIGINT AS crashed_trials,
       count(DISTINCT case_id) FILTER (WHERE parent_case_id IS NULL)::BIGINT AS searches,
       max(round) AS last_round, coalesce(sum(elapsed_us), 0)::BIGINT AS elapsed_us,
       max(started_at) AS last_started_at
FROM trials_d GROUP BY request_id
