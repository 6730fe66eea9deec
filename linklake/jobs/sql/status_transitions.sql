WITH transitions AS (
  SELECT name, status AS to_status,
         coalesce(lag(status) OVER (PARTITION BY name ORDER BY seq NULLS FIRST), '(none)')
           AS from_status
  FROM (${status_events}) QUALIFY seq IS NOT NULL
)
SELECT from_status, to_status, count(*) AS n_updates, count(DISTINCT name) AS n_names,
       from_status = 'staged' AND to_status IN ('uploaded', 'missing', 'error') AS allowed
FROM transitions GROUP BY from_status, to_status
