SELECT row_id, line FROM records
