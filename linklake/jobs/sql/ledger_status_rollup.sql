WITH sized AS (
  SELECT ${host} AS h, coalesce(status, '(none)') AS s, name, download_date,
         octet_length(content) AS n_bytes
  FROM file_ledger LEFT JOIN lake_objects USING (lake_path)
)
SELECT ['detail', 'host', 'status', 'total'][grouping(h, s) + 1] AS level,
       coalesce(h, '*') AS host, coalesce(s, '*') AS status, count(*) AS n_rows,
       count(DISTINCT name) AS n_names, coalesce(sum(n_bytes), 0)::BIGINT AS lake_bytes,
       max(download_date) AS last_registered
FROM sized GROUP BY CUBE (h, s)
