SELECT len(string_split(line, ','))::INT AS width, count(*)::BIGINT AS n_records,
       count(DISTINCT prefix)::BIGINT AS n_prefixes
FROM records GROUP BY 1
