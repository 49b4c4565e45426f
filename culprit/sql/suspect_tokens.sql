, failing AS (SELECT DISTINCT prefix FROM candidates WHERE item_b = 'entryNum68523287000'),
held AS (
  SELECT prefix, item AS token FROM items
  UNION SELECT prefix, unnest(string_split(prefix, ',')) FROM items)
SELECT token, count(f.prefix) AS n_failing, count(*) AS n_groups,
       count(f.prefix) / sqrt(count(*) * (SELECT count(*) FROM failing)) AS score
FROM held h LEFT JOIN failing f ON f.prefix = h.prefix GROUP BY token HAVING count(f.prefix) > 0
