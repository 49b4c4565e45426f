, a AS (SELECT prefix, item_a, item_b, count(*) AS n FROM candidates GROUP BY ALL),
e AS (SELECT prefix, item_a, item_b, count(*) AS n FROM expected GROUP BY ALL)
SELECT coalesce(a.prefix, e.prefix) AS prefix, coalesce(a.item_a, e.item_a) AS item_a,
       coalesce(a.item_b, e.item_b) AS item_b,
       coalesce(a.n, 0)::BIGINT AS actual_count, coalesce(e.n, 0)::BIGINT AS expected_count
FROM a FULL OUTER JOIN e
  ON a.prefix = e.prefix AND a.item_a = e.item_a AND a.item_b = e.item_b
WHERE coalesce(a.n, 0) <> coalesce(e.n, 0)
