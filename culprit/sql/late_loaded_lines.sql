SELECT row_id, source_file, loaded_at, (lag // 3600000000)::BIGINT AS lag_hours
FROM (SELECT row_id, source_file, loaded_at,
             epoch_us(loaded_at) - epoch_us(try_strptime(
               regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')) AS lag
      FROM itemset_lines)
WHERE lag >= 48 * 3600000000
