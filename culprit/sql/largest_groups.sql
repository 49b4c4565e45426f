, g AS (SELECT prefix, count(*) AS n_records, count(DISTINCT item) AS n_items FROM records GROUP BY prefix)
SELECT (row_number() OVER (ORDER BY n_records DESC, prefix))::INT AS rank, prefix,
       n_records::BIGINT AS n_records, n_items::BIGINT AS n_items,
       (n_items * (n_items - 1) // 2)::BIGINT AS n_candidates
FROM g ORDER BY n_records DESC, prefix LIMIT 10
