, g AS (SELECT prefix, count(DISTINCT item) AS m FROM records GROUP BY prefix)
SELECT 'lines' AS stage, (SELECT count(*) FROM itemset_lines)::BIGINT AS rows
UNION ALL SELECT 'records', (SELECT count(*) FROM records)::BIGINT
UNION ALL SELECT 'groups', (SELECT count(*) FROM g)::BIGINT
UNION ALL SELECT 'joinable_groups', (SELECT count(*) FROM g WHERE m >= 2)::BIGINT
UNION ALL SELECT 'candidates', (SELECT count(*) FROM candidates)::BIGINT
UNION ALL SELECT 'faulty', (SELECT count(*) FROM faulty)::BIGINT
UNION ALL SELECT 'traced', (SELECT count(*) FROM traced)::BIGINT
