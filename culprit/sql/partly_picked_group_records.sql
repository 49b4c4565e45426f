, picks AS (
  SELECT DISTINCT e.prefix, e.item_a, e.item_b FROM expected e
  JOIN candidates c ON e.prefix = c.prefix AND e.item_a = c.item_a AND e.item_b = c.item_b),
chosen AS (SELECT prefix, count(*) AS n_chosen FROM picks GROUP BY 1),
outputs AS (SELECT prefix, count(*) AS n_outputs FROM candidates GROUP BY 1)
SELECT r.row_id, r.prefix, r.item, n_chosen, n_outputs
FROM records r JOIN chosen USING (prefix) JOIN outputs USING (prefix)
WHERE n_outputs > n_chosen
