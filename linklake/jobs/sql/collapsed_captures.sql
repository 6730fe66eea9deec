WITH counts AS (
  SELECT page_id, p.page_url, p.captured_at, count(link_id)::INT AS n_links,
         CASE WHEN html IS NULL THEN 'failed_visit'
              WHEN NOT regexp_matches(html, '(?i)</(body|html)\s*>') THEN 'cut_off'
              ELSE 'fewer_links' END AS cause
  FROM (${captured_pages}) p LEFT JOIN (${captured_links}) USING (page_id) GROUP BY ALL
)
SELECT page_id, page_url, captured_at, n_links,
       lag(nullif(n_links, 0) IGNORE NULLS)
         OVER (PARTITION BY page_url ORDER BY captured_at, page_id) AS links_before,
       cause
FROM counts QUALIFY n_links < 0.5 * links_before
