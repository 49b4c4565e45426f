, fitems AS (SELECT DISTINCT source_file, prefix, item FROM records),
fc AS (
  SELECT a.source_file, a.prefix, a.item AS item_a, b.item AS item_b
  FROM fitems a JOIN fitems b
    ON a.source_file = b.source_file AND a.prefix = b.prefix AND a.item < b.item
  WHERE a.item = 'entryNumA' OR b.item = 'entryNumA'
     OR list_contains(string_split(a.prefix, ','), 'entryNumA')),
files AS (SELECT DISTINCT source_file FROM itemset_lines),
nr AS (SELECT source_file, count(*) AS n FROM records GROUP BY source_file),
nf AS (SELECT source_file, count(*) AS n FROM fc GROUP BY source_file)
SELECT f.source_file, coalesce(nr.n, 0)::BIGINT AS n_records, coalesce(nf.n, 0)::BIGINT AS n_faulty,
       coalesce(nf.n, 0) > 0 AS failed
FROM files f LEFT JOIN nr USING (source_file) LEFT JOIN nf USING (source_file)
