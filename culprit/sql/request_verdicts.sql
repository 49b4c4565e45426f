, r AS (SELECT DISTINCT * FROM debug_requests),
n AS (SELECT *, lower(trim(job)) AS j, lower(trim(strategy)) AS s, lower(trim(split_kind)) AS k FROM r),
v AS (SELECT request_id, CASE
  WHEN j IS NULL OR j NOT IN ('localize', 'localize_untraced', 'marker', 'differential', 'tagged') THEN 'bad_job'
  WHEN j IN ('localize', 'localize_untraced', 'tagged') AND coalesce(fault_token, '') = '' THEN 'bad_fault_token'
  WHEN j = 'marker' AND coalesce(watch_token, '') = '' THEN 'bad_watch_token'
  WHEN j = 'differential' AND (coalesce(trigger_token, '') = '' OR coalesce(replacement_token, '') = '')
    THEN 'bad_trigger'
  WHEN s IS NOT NULL AND s NOT IN ('first', 'all') THEN 'bad_strategy'
  WHEN min_size < 1 THEN 'bad_min_size'
  WHEN k IS NOT NULL AND k NOT IN ('equal', 'weighted', 'random', 'round_robin') THEN 'bad_split'
  WHEN k = 'weighted' AND (weights IS NULL OR len(weights) = 0
       OR len(list_filter(weights, lambda w: w < 0)) > 0 OR list_sum(weights) = 0) THEN 'bad_weights'
  WHEN max_tests < 1 THEN 'bad_max_tests' END AS reason FROM n)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM v
