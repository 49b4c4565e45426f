SELECT out_id, line,
       CASE WHEN line IS NULL THEN 'null' WHEN len(t) = 0 THEN 'empty' WHEN len(t) = 1 THEN 'no_pair'
            ELSE 'pair_without_comma' END AS reason
FROM (SELECT out_id, line, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM expected_lines)
WHERE line IS NULL OR len(t) < 2 OR NOT contains(t[2], ',')
