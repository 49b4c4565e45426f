SELECT row_id,
       CASE WHEN hit THEN array_to_string(list_transform(t, lambda x, i:
              CASE WHEN i - 1 = p % len(t) THEN 'entryNumA' ELSE x END), ',') ELSE l END AS line,
       hit
FROM (SELECT row_id, l, string_split(l, ',') AS t,
             coalesce(l IS NOT NULL AND CAST('0x' || substr(md5('42:hit:' || row_id), 1, 8) AS BIGINT)
               < 0.001 * 4294967296, false) AS hit,
             CAST('0x' || substr(md5('42:pos:' || row_id), 1, 8) AS BIGINT) AS p
      FROM lines)
