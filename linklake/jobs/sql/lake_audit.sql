WITH claims AS (
  SELECT * FROM file_ledger WHERE status = 'uploaded' AND lake_path IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lake_path ORDER BY id) = 1
)
SELECT lake_path, id AS ledger_id,
       CASE WHEN id IS NULL THEN 'orphan' WHEN o.content IS NULL THEN 'lost'
            WHEN s.content IS NULL THEN 'unverified' WHEN s.content = o.content THEN 'verified'
            ELSE 'differs' END AS finding,
       octet_length(o.content) AS n_bytes
FROM claims
FULL JOIN lake_objects o USING (lake_path)
LEFT JOIN staging_files s USING (staging_path)
