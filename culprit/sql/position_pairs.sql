, ranked AS (SELECT prefix, item, row_number() OVER (PARTITION BY prefix ORDER BY item) - 1 AS pos
             FROM items)
SELECT a.prefix, a.pos::INT AS pos_a, b.pos::INT AS pos_b, a.item AS item_a, b.item AS item_b
FROM ranked a JOIN ranked b ON a.prefix = b.prefix AND a.pos < b.pos
