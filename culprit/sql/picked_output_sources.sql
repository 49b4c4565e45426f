, picks AS (
  SELECT DISTINCT e.prefix, e.item_a, e.item_b FROM expected e
  JOIN candidates c ON e.prefix = c.prefix AND e.item_a = c.item_a AND e.item_b = c.item_b)
SELECT r.row_id, r.prefix, r.item, g.n_picks,
       EXISTS (SELECT 1 FROM picks p WHERE p.prefix = r.prefix AND r.item IN (p.item_a, p.item_b)) AS in_pick
FROM records r JOIN (SELECT prefix, count(*) AS n_picks FROM picks GROUP BY 1) g ON g.prefix = r.prefix
