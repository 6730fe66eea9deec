-- The rows that registering `links` adds to `file_ledger`.
SELECT (SELECT coalesce(max(id), 0) FROM file_ledger) + row_number() OVER (ORDER BY place) AS id,
       name, url, TIMESTAMP '2024-02-01 00:00:00' AS download_date,
       CASE WHEN ${safe_name} THEN 'staged' ELSE 'error' END AS status,
       CASE WHEN ${safe_name} THEN 'staging/' || name END AS staging_path,
       NULL::VARCHAR AS lake_path
FROM (
  SELECT * FROM links WHERE name NOT IN (SELECT name FROM file_ledger)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY place) = 1
)
