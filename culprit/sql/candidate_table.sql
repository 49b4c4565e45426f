SELECT md5(concat_ws(',', prefix, item_a, item_b)) AS output_id, prefix, item_a, item_b,
       prefix || ': ' || item_a || ',' || item_b || '-' || md5(concat_ws(',', prefix, item_a, item_b))
       AS rendered
FROM candidates
