WITH visits AS (
  SELECT url, http_status, body, error IS NULL AND http_status IS NOT NULL AS loads,
         CASE WHEN NOT loads THEN coalesce(error, 'connection')
              WHEN http_status BETWEEN 400 AND 599 THEN 'http' END AS failure
  FROM (SELECT DISTINCT url FROM watch_list) LEFT JOIN web_responses USING (url)
)
SELECT url, try_no,
       (SELECT coalesce(max(attempt_id), 0) FROM transfer_log)
         + row_number() OVER (ORDER BY try_no, url) AS attempt_id,
       TIMESTAMP '2024-02-01' + to_minutes(5 * (try_no - 1)) AS started_at, 'page' AS step,
       nullif(${host}, '(none)') AS host, http_status,
       CASE WHEN failure IS NULL THEN coalesce(octet_length(body), 0) END AS n_bytes,
       failure AS error
FROM visits, (VALUES (1), (2), (3), (4)) AS tries (try_no) WHERE try_no = 1 OR NOT loads
