SELECT l AS line FROM lines
WHERE l IS NOT NULL AND NOT contains(l, chr(13)) AND NOT contains(l, chr(10))
