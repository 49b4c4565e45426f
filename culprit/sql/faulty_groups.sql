, nf AS (SELECT prefix, count(*) AS n FROM faulty GROUP BY prefix)
SELECT r.prefix, count(*)::BIGINT AS n_records, count(DISTINCT r.item)::BIGINT AS n_items,
       any_value(nf.n)::BIGINT AS n_faulty
FROM records r JOIN nf USING (prefix) GROUP BY r.prefix
