SELECT date_trunc('hour', started_at) AS window_start, step, count(*) AS attempts,
       count(error) AS failures,
       coalesce(sum(n_bytes) FILTER (error IS NULL), 0)::BIGINT AS n_bytes,
       max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * FROM transfer_log) GROUP BY ALL
