SELECT source_file, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE l IS NOT NULL AND list_contains(string_split(l, ','), 'entryNumA'))::BIGINT
         AS n_fault_lines,
       (count(*) FILTER (WHERE l IS NOT NULL AND list_contains(string_split(l, ','), 'entryNumA')))
         / count(*) AS share
FROM lines GROUP BY source_file
