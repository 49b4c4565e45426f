SELECT row_id, (CAST('0x' || substr(md5('42:split:' || row_id), 1, 8) AS BIGINT) % 4)::INT AS chunk
FROM traced
