, buggy AS (
  SELECT prefix, item_a,
         CASE WHEN item_b = 'entryNum68523287000' THEN 'entryNum0' ELSE item_b END AS item_b
  FROM candidates),
c AS (SELECT prefix, item_a, item_b, count(*) AS n FROM candidates GROUP BY ALL),
b AS (SELECT prefix, item_a, item_b, count(*) AS n FROM buggy GROUP BY ALL)
SELECT coalesce(c.prefix, b.prefix) AS prefix, coalesce(c.item_a, b.item_a) AS item_a,
       coalesce(c.item_b, b.item_b) AS item_b,
       coalesce(c.n, 0)::BIGINT AS correct_count, coalesce(b.n, 0)::BIGINT AS buggy_count
FROM c FULL OUTER JOIN b
  ON c.prefix = b.prefix AND c.item_a = b.item_a AND c.item_b = b.item_b
WHERE coalesce(c.n, 0) <> coalesce(b.n, 0)
