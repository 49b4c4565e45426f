SELECT request_id, rank::INT AS rank, case_id, kind, chunk_index, elapsed_us FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY elapsed_us DESC, case_id, kind, chunk_index NULLS FIRST, started_at) AS rank
  FROM trials_d WHERE elapsed_us IS NOT NULL)
WHERE rank <= 3
