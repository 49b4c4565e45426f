SELECT prefix || ': ' || item_a || ',' || item_b || '-' || md5(concat_ws(',', prefix, item_a, item_b))
       AS rendered
FROM candidates
