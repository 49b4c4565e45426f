SELECT row_id, prefix, item FROM records
