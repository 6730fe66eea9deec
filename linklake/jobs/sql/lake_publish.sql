WITH ${publish_backlog}
SELECT name, staging_path, octet_length(content) AS n_bytes, sha256(content) AS sha256 FROM uploads
