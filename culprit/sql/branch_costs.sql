SELECT * FROM (
  WITH RECURSIVE links AS (SELECT DISTINCT parent_case_id AS a, case_id AS b FROM trials_d WHERE parent_case_id IS NOT NULL),
  branch(root, case_id) AS (
    SELECT DISTINCT case_id, case_id FROM trials_d
    UNION
    SELECT root, b FROM branch JOIN links ON a = case_id)
  SELECT root AS case_id, count(DISTINCT case_id) AS cases, count(*) AS trials,
         count(*) FILTER (failed) AS failed, CAST(coalesce(sum(elapsed_us), 0) AS BIGINT) AS elapsed_us,
         min(trial_rows) FILTER (failed) AS smallest_failing_rows
  FROM branch JOIN trials_d USING (case_id) GROUP BY root)
