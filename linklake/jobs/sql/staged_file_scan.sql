SELECT id, staging_path,
       CASE WHEN staging_path IS NULL THEN 'no_path' WHEN modified_at IS NULL THEN 'absent'
            WHEN content IS NULL THEN 'unreadable' ELSE 'present' END AS state,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM file_ledger LEFT JOIN staging_files USING (staging_path)
