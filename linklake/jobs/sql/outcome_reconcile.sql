WITH expected AS (
  SELECT name, attempt_id,
         CASE WHEN error IS NULL AND step = 'download' THEN 'staged'
              WHEN error IS NULL THEN 'uploaded'
              WHEN error = 'not_found' AND step = 'upload' THEN 'missing'
              ELSE 'error' END AS expected_status,
         CASE WHEN expected_status = 'uploaded' THEN 'raw/' || name END AS expected_path
  FROM transfer_log WHERE step IN ('download', 'upload')
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY attempt_id DESC) = 1
)
SELECT id, name, status, attempt_id, expected_status, expected_path
FROM file_ledger LEFT JOIN expected USING (name)
WHERE attempt_id IS NULL OR status IS DISTINCT FROM expected_status
   OR lake_path IS DISTINCT FROM expected_path
