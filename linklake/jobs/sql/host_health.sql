WITH daily AS (
  SELECT host, started_at::DATE AS log_date, count(*) AS attempts, count(error) AS failures,
         count(*) FILTER (error = 'timeout') AS timeouts,
         coalesce(sum(n_bytes) FILTER (error IS NULL), 0)::BIGINT AS n_bytes,
         avg(elapsed_ms) FILTER (error IS NULL) AS mean_ms
  FROM (${host_requests}) GROUP BY ALL
)
SELECT *, (SELECT sum(w.failures) / sum(w.attempts) FROM daily w
           WHERE w.host = d.host AND w.log_date BETWEEN d.log_date - 6 AND d.log_date)
            AS failure_rate_7d
FROM daily d
