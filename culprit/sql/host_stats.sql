SELECT host, count(*)::BIGINT AS trials, count(*) FILTER (WHERE failed IS NULL)::BIGINT AS crashed,
       count(*) FILTER (WHERE elapsed_us IS NULL)::BIGINT AS unreported,
       coalesce(sum(elapsed_us), 0)::BIGINT AS elapsed_us, max(elapsed_us) AS max_elapsed_us
FROM trials_d GROUP BY host
