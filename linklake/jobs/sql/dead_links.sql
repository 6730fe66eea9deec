SELECT scrape_id, link_id, page_url, name, l.url,
       CASE WHEN r.url IS NULL THEN 'unrecorded'
            WHEN error IS NOT NULL OR http_status IS NULL THEN 'transport'
            WHEN http_status BETWEEN 400 AND 499 THEN 'client'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server' END AS reason,
       http_status
FROM (${latest_links}) l LEFT JOIN web_responses r ON l.url = r.url
WHERE reason IS NOT NULL
