-- Shared relations over the project's tables, as the jobs define them.
WITH lines AS (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                 ELSE line END AS l
  FROM itemset_lines),
records AS (
  SELECT row_id, source_file, tag, loaded_at, l AS line,
         left(l, length(l) - length(string_split(l, ',')[-1]) - 1) AS prefix,
         string_split(l, ',')[-1] AS item
  FROM lines WHERE l IS NOT NULL AND contains(l, ',')),
items AS (SELECT DISTINCT prefix, item FROM records),
candidates AS (
  SELECT a.prefix, a.item AS item_a, b.item AS item_b
  FROM items a JOIN items b ON a.prefix = b.prefix AND a.item < b.item),
faulty AS (
  SELECT * FROM candidates
  WHERE item_a = 'entryNumA' OR item_b = 'entryNumA'
     OR list_contains(string_split(prefix, ','), 'entryNumA')),
traced AS (
  SELECT * FROM records WHERE prefix IN (SELECT prefix FROM faulty)),
traced_pos AS (
  SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos,
         count(*) OVER () AS n FROM traced),
expected AS (
  SELECT out_id, t[1] AS prefix, split_part(t[2], ',', 1) AS item_a,
         split_part(t[2], ',', 2) AS item_b
  FROM (SELECT out_id, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM expected_lines)
  WHERE len(t) >= 2 AND contains(t[2], ',')),
trials_d AS (SELECT DISTINCT * FROM search_trials)
