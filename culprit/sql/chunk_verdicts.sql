, ch AS (SELECT *, (pos * 16) // n AS chunk FROM traced_pos),
bad AS (
  SELECT DISTINCT a.chunk FROM ch a JOIN ch b
    ON a.chunk = b.chunk AND a.prefix = b.prefix AND a.item < b.item
  WHERE a.item = 'entryNumA' OR b.item = 'entryNumA'
     OR list_contains(string_split(a.prefix, ','), 'entryNumA'))
SELECT chunk::INT AS chunk, count(*)::BIGINT AS n_rows, chunk IN (SELECT chunk FROM bad) AS failed
FROM ch GROUP BY chunk
