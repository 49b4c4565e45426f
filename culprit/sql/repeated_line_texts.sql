SELECT l AS line, count(*)::BIGINT AS n_rows, count(DISTINCT source_file)::BIGINT AS n_files,
       min(row_id) AS first_row_id
FROM lines WHERE l IS NOT NULL GROUP BY l HAVING count(*) >= 2
