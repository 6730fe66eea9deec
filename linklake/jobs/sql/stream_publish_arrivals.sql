WITH arrived AS (
  SELECT id, name, CASE WHEN ${safe_name} THEN content END AS content
  FROM file_ledger JOIN staging_files USING (staging_path) WHERE status = 'staged'
)
SELECT id, name, CASE WHEN content IS NULL THEN 'error' ELSE 'uploaded' END AS status,
       CASE WHEN content IS NOT NULL THEN 'raw/' || name END AS lake_path,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM arrived
