SELECT * FROM (
  SELECT id, unnest([
    CASE WHEN id > first_id THEN 'duplicate_name' END,
    CASE WHEN status IS NULL OR status NOT IN ('staged', 'uploaded', 'missing', 'error')
         THEN 'bad_status' END,
    CASE WHEN NOT ${safe_name} THEN 'unsafe_name' END,
    CASE WHEN staging_path IS DISTINCT FROM 'staging/' || name THEN 'bad_staging_path' END,
    CASE WHEN status = 'uploaded' AND lake_path IS DISTINCT FROM 'raw/' || name
         THEN 'bad_lake_path' END,
    CASE WHEN status IS DISTINCT FROM 'uploaded' AND lake_path IS NOT NULL
         THEN 'stray_lake_path' END]) AS rule, name
  FROM (SELECT *, min(id) OVER (PARTITION BY name) AS first_id FROM file_ledger)
) WHERE rule IS NOT NULL
