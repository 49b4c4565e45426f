SELECT row_id, (i - 1)::INT AS position, t[i] AS token
FROM (SELECT row_id, string_split(l, ',') AS t FROM lines WHERE line IS NOT NULL AND line <> ''),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
WHERE NOT (regexp_full_match(t[i], 'entryNum[0-9]+') OR t[i] = 'entryNumA')
