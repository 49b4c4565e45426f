SELECT request_id, round, kind, count(*)::BIGINT AS trials,
       count(*) FILTER (WHERE failed)::BIGINT AS failed,
       count(*) FILTER (WHERE failed IS NULL)::BIGINT AS crashed,
       sum(trial_rows)::BIGINT AS rows_tested, max(case_rows)::BIGINT AS max_case_rows,
       coalesce(sum(elapsed_us), 0)::BIGINT AS elapsed_us
FROM trials_d GROUP BY request_id, round, kind
