SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1)::BIGINT AS pos FROM itemset_lines
