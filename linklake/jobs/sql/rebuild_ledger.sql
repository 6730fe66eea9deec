WITH names AS (
  SELECT name, url, started_at, attempt_id,
         CASE WHEN NOT ${safe_name} THEN 'error'
              WHEN 'raw/' || name IN (SELECT lake_path FROM lake_objects) THEN 'uploaded'
              WHEN NOT bool_or(error IS NULL) OVER (PARTITION BY name) THEN 'error'
              WHEN 'staging/' || name IN (SELECT staging_path FROM staging_files) THEN 'staged'
              ELSE 'missing' END AS status
  FROM transfer_log WHERE step = 'download' AND name IS NOT NULL AND url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY attempt_id) = 1
)
SELECT row_number() OVER (ORDER BY attempt_id) AS id, name, url, started_at AS download_date, status,
       CASE WHEN ${safe_name} THEN 'staging/' || name END AS staging_path,
       CASE WHEN status = 'uploaded' THEN 'raw/' || name END AS lake_path
FROM names
