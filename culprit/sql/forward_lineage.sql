, sources AS (SELECT row_id, prefix FROM records
              WHERE list_contains(string_split(line, ','), 'entryNumA'))
SELECT s.row_id, s.prefix, c.item_a, c.item_b FROM sources s JOIN candidates c USING (prefix)
