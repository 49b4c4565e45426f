SELECT row_id, source_file, line_no, l AS line FROM lines
