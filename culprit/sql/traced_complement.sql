SELECT row_id, ((pos * 4) // n)::INT AS chunk FROM traced_pos WHERE (pos * 4) // n <> 1
