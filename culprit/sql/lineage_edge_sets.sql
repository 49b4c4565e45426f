SELECT 'record_to_group' AS stage, CAST(row_id AS VARCHAR) AS src_id, prefix AS dst_id FROM records
UNION ALL
SELECT 'group_to_output', prefix, md5(concat_ws(',', prefix, item_a, item_b)) FROM candidates
