WITH by_name AS MATERIALIZED (
  WITH links AS (${feed_links}) SELECT * FROM file_ledger UNION ALL SELECT * FROM (${registered})
), skipped AS (
  SELECT sha256(url) || regexp_extract(label, '\.[A-Za-z0-9]{1,16}\z') AS name, url, place, label
  FROM (SELECT name AS label, url, place FROM (${feed_links}))
  WHERE url NOT IN (SELECT url FROM by_name)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY place) = 1
)
SELECT staged.*, label FROM (
  WITH file_ledger AS (FROM by_name), links AS (SELECT name, url, place FROM skipped)
  SELECT * EXCLUDE (body), octet_length(body) AS n_bytes, sha256(body) AS sha256
  FROM (${downloaded})
) AS staged JOIN skipped USING (name)
