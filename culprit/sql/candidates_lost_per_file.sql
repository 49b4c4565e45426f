, support AS (
  SELECT prefix, item, min(source_file) AS source_file FROM records
  GROUP BY 1, 2 HAVING count(DISTINCT source_file) = 1)
SELECT DISTINCT s.source_file, c.prefix, c.item_a, c.item_b
FROM candidates c JOIN support s ON s.prefix = c.prefix AND (s.item = c.item_a OR s.item = c.item_b)
