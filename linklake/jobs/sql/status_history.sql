WITH versions AS (
  SELECT * FROM (${status_events})
  WINDOW in_order AS (PARTITION BY name ORDER BY seq NULLS FIRST)
  QUALIFY seq IS NULL OR status IS DISTINCT FROM lag(status) OVER in_order
       OR lake_path IS DISTINCT FROM lag(lake_path) OVER in_order
)
SELECT name, (row_number() OVER in_order)::INT AS version, status, lake_path, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY name ORDER BY seq NULLS FIRST)
