SELECT prefix, list_sort(list(DISTINCT item)) AS items FROM records GROUP BY prefix
