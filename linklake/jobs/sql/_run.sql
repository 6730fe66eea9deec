-- Staging `links`, and then publishing.
downloaded AS (${downloaded}),
ledger AS (SELECT * FROM file_ledger UNION ALL SELECT * EXCLUDE (body) FROM downloaded),
staging AS (
  SELECT staging_path, coalesce(body, content) AS content
  FROM staging_files
  FULL JOIN (SELECT staging_path, body FROM downloaded WHERE status = 'staged') USING (staging_path)
), ${publish}
