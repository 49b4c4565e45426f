SELECT count(*) > 0 AS failed, count(*)::BIGINT AS n_faulty FROM faulty
