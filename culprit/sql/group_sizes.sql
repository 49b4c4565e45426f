SELECT prefix, count(*)::BIGINT AS n_records, count(DISTINCT item)::BIGINT AS n_items,
       (count(DISTINCT item) * (count(DISTINCT item) - 1) // 2)::BIGINT AS n_candidates
FROM records GROUP BY prefix
