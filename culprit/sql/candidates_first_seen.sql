, firsts AS (SELECT prefix, item, min(loaded_at) AS t FROM records GROUP BY prefix, item)
SELECT c.prefix, c.item_a, c.item_b, greatest(a.t, b.t) AS first_seen_at
FROM candidates c JOIN firsts a ON a.prefix = c.prefix AND a.item = c.item_a
JOIN firsts b ON b.prefix = c.prefix AND b.item = c.item_b
