WITH RECURSIVE walk (url, reached, hops) AS (
  SELECT DISTINCT url, url, 0 FROM file_ledger
  UNION ALL
  SELECT walk.url, moved_to, hops + 1 FROM walk JOIN web_responses r ON r.url = reached
  WHERE moved_to IS NOT NULL AND hops <= 30
), ends AS (
  SELECT url, arg_max(reached, hops) AS reached, max(hops) AS hops FROM walk GROUP BY url
)
SELECT url,
       CASE WHEN hops > 30 THEN 'too_many'
            WHEN reached IN (SELECT url FROM web_responses) THEN 'resolved'
            ELSE 'unrecorded' END AS outcome,
       CASE WHEN hops <= 30 THEN reached END AS final_url,
       CASE WHEN hops <= 30 THEN hops END AS hops
FROM ends
