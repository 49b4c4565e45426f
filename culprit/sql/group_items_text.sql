SELECT prefix, string_agg(item, ';' ORDER BY item) AS items_text FROM records GROUP BY prefix
