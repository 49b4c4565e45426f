SELECT prefix, list(item ORDER BY item) AS items, count(*) AS n_records
FROM records GROUP BY prefix
