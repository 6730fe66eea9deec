SELECT watch_id, w.url, html IS NOT NULL AS ok, html, ${request_error} AS error
FROM watch_list w
LEFT JOIN web_responses r ON r.url = w.url
LEFT JOIN (
  WITH watched AS MATERIALIZED (FROM (${downloads}) WHERE url IN (SELECT url FROM watch_list))
  SELECT url, ${page_text} AS html FROM watched
) p ON p.url = w.url
