SELECT row_id, line, prefix, item FROM traced
