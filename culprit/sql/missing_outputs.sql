, e AS (SELECT prefix, item_a, item_b, count(*) AS n_lines FROM expected GROUP BY 1, 2, 3),
known AS (
  SELECT e.*, e.prefix IN (SELECT prefix FROM items) AS p,
         (e.prefix, e.item_a) IN (SELECT (prefix, item) FROM items) AS a,
         (e.prefix, e.item_b) IN (SELECT (prefix, item) FROM items) AS b FROM e)
SELECT prefix, item_a, item_b, n_lines,
       CASE WHEN NOT p THEN 'no_prefix' WHEN NOT a AND NOT b THEN 'no_items'
            WHEN NOT a THEN 'no_item_a' WHEN NOT b THEN 'no_item_b'
            WHEN item_a = item_b THEN 'same_item' ELSE 'reversed' END AS reason
FROM known WHERE NOT (p AND a AND b AND item_a < item_b)
