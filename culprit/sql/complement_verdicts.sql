, p AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY row_id) - 1 AS rel,
               count(*) OVER (PARTITION BY prefix) AS s FROM traced),
ch AS (SELECT *, least(4, s) AS k, (rel * least(4, s)) // s AS chunk FROM p),
cases AS (SELECT DISTINCT prefix, s, k, unnest(range(k)) AS c FROM ch),
comp AS (SELECT cases.prefix, cases.c, ch.item FROM cases JOIN ch
           ON ch.prefix = cases.prefix AND ch.chunk <> cases.c),
bad AS (
  SELECT DISTINCT a.prefix, a.c FROM comp a JOIN comp b
    ON a.prefix = b.prefix AND a.c = b.c AND a.item < b.item
  WHERE a.item = 'entryNumA' OR b.item = 'entryNumA'
     OR list_contains(string_split(a.prefix, ','), 'entryNumA')),
sz AS (SELECT prefix, chunk, count(*) AS k FROM ch GROUP BY ALL)
SELECT cases.prefix, cases.c::INT AS chunk, (cases.s - coalesce(sz.k, 0))::BIGINT AS n_rows,
       EXISTS (SELECT 1 FROM bad WHERE bad.prefix = cases.prefix AND bad.c = cases.c) AS failed
FROM cases LEFT JOIN sz ON sz.prefix = cases.prefix AND sz.chunk = cases.c
