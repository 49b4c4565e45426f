SELECT request_id, count(*)::BIGINT AS n_trials, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at
FROM trials_d WHERE request_id NOT IN (SELECT request_id FROM debug_requests)
GROUP BY request_id
