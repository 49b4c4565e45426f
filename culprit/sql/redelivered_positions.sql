SELECT source_file, line_no, count(*)::BIGINT AS n_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       (count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END)) = 1 AS same_text
FROM itemset_lines GROUP BY source_file, line_no HAVING count(*) >= 2
