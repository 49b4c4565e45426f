, inj AS (
  SELECT row_id, hit,
         CASE WHEN hit THEN array_to_string(list_transform(t, lambda x, i:
           CASE WHEN i - 1 = p % len(t) THEN 'entryNumA' ELSE x END), ',') ELSE l END AS line
  FROM (SELECT row_id, l, string_split(l, ',') AS t,
               coalesce(l IS NOT NULL AND CAST('0x' || substr(md5('42:hit:' || row_id), 1, 8) AS BIGINT)
                 < 0.001 * 4294967296, false) AS hit,
               CAST('0x' || substr(md5('42:pos:' || row_id), 1, 8) AS BIGINT) AS p
        FROM lines)),
irec AS (SELECT row_id, hit, left(line, length(line) - length(string_split(line, ',')[-1]) - 1) AS prefix,
                string_split(line, ',')[-1] AS item
         FROM inj WHERE line IS NOT NULL AND contains(line, ',')),
ig AS (SELECT prefix FROM irec GROUP BY prefix
       HAVING count(DISTINCT item) >= 2 AND (bool_or(item = 'entryNumA')
              OR list_contains(string_split(prefix, ','), 'entryNumA'))),
reached AS (SELECT count(*) AS n FROM irec WHERE hit AND prefix IN (SELECT prefix FROM ig))
SELECT (SELECT count(*) FROM inj WHERE hit)::BIGINT AS injected, (SELECT n FROM reached)::BIGINT AS reached,
       CASE WHEN (SELECT count(*) FROM inj WHERE hit) > 0
            THEN (SELECT n FROM reached) / (SELECT count(*) FROM inj WHERE hit) END AS recall
