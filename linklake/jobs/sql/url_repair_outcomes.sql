SELECT base, form, count(*) AS n_links, count(DISTINCT url) AS n_urls,
       count(DISTINCT url) FILTER (body IS NULL) AS n_failing
FROM (${captured_links}) LEFT JOIN (${downloads}) USING (url) GROUP BY ALL
