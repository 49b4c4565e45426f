SELECT prefix, item_a,
       CASE WHEN item_b = 'entryNum68523287000' THEN 'entryNum0' ELSE item_b END AS item_b
FROM candidates
