SELECT name, count(DISTINCT url) AS n_urls, count(DISTINCT site) AS n_sites,
       arg_min(url, (scrape_id, link_id)) AS kept_url, count(DISTINCT body) AS n_contents,
       n_contents - arg_min(body IS NOT NULL, (scrape_id, link_id))::INT AS n_lost
FROM link_feed LEFT JOIN (${downloads}) USING (url)
WHERE link_id BETWEEN 1 AND 1000 GROUP BY name HAVING n_urls > 1
