SELECT staging_path, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       CASE WHEN content IS NULL THEN 'unreadable' END AS error
FROM staging_files
