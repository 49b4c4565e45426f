SELECT row_id, (CASE WHEN pos * 8 < 1 * n THEN 0 WHEN pos * 8 < 3 * n THEN 1 ELSE 2 END)::INT AS chunk
FROM traced_pos
