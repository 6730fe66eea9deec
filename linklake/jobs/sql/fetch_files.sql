SELECT l.url, d.url IS NOT NULL AS ok, http_status, octet_length(d.body) AS n_bytes,
       sha256(d.body) AS sha256, ${request_error} AS error
FROM (SELECT DISTINCT url FROM link_feed) l
LEFT JOIN web_responses r ON r.url = l.url
LEFT JOIN (${downloads}) d ON d.url = l.url
