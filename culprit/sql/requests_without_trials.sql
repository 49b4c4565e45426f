SELECT DISTINCT request_id, job, submitted_at FROM debug_requests
WHERE request_id NOT IN (SELECT request_id FROM search_trials WHERE request_id IS NOT NULL)
