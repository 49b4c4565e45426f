, titems AS (SELECT DISTINCT tag, prefix, item FROM records)
SELECT a.tag, a.prefix, a.item AS item_a, b.item AS item_b
FROM titems a JOIN titems b
  ON a.tag IS NOT DISTINCT FROM b.tag AND a.prefix = b.prefix AND a.item < b.item
