WITH ordered AS (
  SELECT *, count(*) FILTER (error IS NULL) OVER in_order AS successes,
         lead(started_at) OVER in_order AS next_at
  FROM (${host_requests}) WINDOW in_order AS (PARTITION BY host ORDER BY started_at, attempt_id)
)
SELECT host, arg_min(attempt_id, (started_at, attempt_id)) AS first_attempt_id,
       min(started_at) AS began_at, max(started_at) AS ended_at, count(*) AS n_failures,
       count(DISTINCT name) FILTER (step = 'download') AS n_files,
       arg_max_null(next_at, (started_at, attempt_id)) AS recovered_at
FROM ordered WHERE error IS NOT NULL GROUP BY host, successes HAVING n_failures >= 3
