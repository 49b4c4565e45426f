, a AS (SELECT prefix, item_a, item_b, count(*) AS n FROM candidates GROUP BY ALL),
e AS (SELECT prefix, item_a, item_b, count(*) AS n FROM expected GROUP BY ALL),
d AS (
  SELECT coalesce(a.prefix, e.prefix) AS prefix, coalesce(a.n, 0) AS na, coalesce(e.n, 0) AS ne
  FROM a FULL OUTER JOIN e
    ON a.prefix = e.prefix AND a.item_a = e.item_a AND a.item_b = e.item_b)
SELECT prefix, sum(na)::BIGINT AS n_actual, sum(ne)::BIGINT AS n_expected,
       sum(CASE WHEN na > ne THEN na - ne ELSE 0 END)::BIGINT AS n_missing,
       sum(CASE WHEN ne > na THEN ne - na ELSE 0 END)::BIGINT AS n_extra
FROM d GROUP BY prefix HAVING bool_or(na <> ne)
