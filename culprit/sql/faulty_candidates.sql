SELECT prefix, item_a, item_b FROM faulty
