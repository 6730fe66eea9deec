WITH paths AS (
  SELECT staging_path FROM staging_files
  UNION SELECT staging_path FROM file_ledger WHERE status = 'staged' AND staging_path IS NOT NULL
), counted AS (
  SELECT staging_path, count(id) FILTER (status = 'staged') AS n_staged, count(id) AS n_rows
  FROM paths LEFT JOIN file_ledger USING (staging_path) GROUP BY ALL
)
SELECT staging_path,
       CASE WHEN modified_at IS NULL THEN 'missing' WHEN n_staged > 0 THEN 'ready'
            WHEN n_rows > 0 THEN 'leftover' ELSE 'orphan' END AS state,
       n_staged, n_rows, octet_length(content) AS n_bytes
FROM counted LEFT JOIN staging_files USING (staging_path)
