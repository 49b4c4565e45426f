, firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                                              ORDER BY loaded_at, row_id) AS rn FROM lines)
  WHERE rn = 1)
SELECT row_id, source_file, line_no, l AS line, tag,
       CASE WHEN l IS NULL OR l = '' OR NOT contains(l, ',') THEN 'quarantined' ELSE 'ok' END AS status,
       CASE WHEN l IS NULL THEN 'null' WHEN l = '' THEN 'empty'
            WHEN NOT contains(l, ',') THEN 'no_comma' END AS reason
FROM firsts
