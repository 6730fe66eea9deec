WITH links AS (${feed_links})
SELECT * EXCLUDE (body), octet_length(body) AS n_bytes, sha256(body) AS sha256 FROM (${downloaded})
