, g AS (SELECT prefix, count(*) AS n_records, count(DISTINCT item) AS n_items FROM records GROUP BY prefix)
SELECT prefix, n_records::BIGINT AS n_records, n_items::BIGINT AS n_items,
       ceil(n_items / 64)::BIGINT AS buckets, (ceil(n_items / 64) * ceil(n_items / 64))::BIGINT AS join_keys,
       (n_items * (n_items - 1) // 2)::BIGINT AS n_candidates,
       ceil((n_items * (n_items - 1) // 2) / (ceil(n_items / 64) * ceil(n_items / 64)))::BIGINT AS pairs_per_key
FROM g WHERE n_items > 64
