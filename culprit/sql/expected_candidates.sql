SELECT out_id, prefix, item_a, item_b FROM expected
