-- The addresses that can be downloaded.
SELECT url, content_type, coalesce(body, ''::BLOB) AS body
FROM web_responses
WHERE error IS NULL AND http_status NOT BETWEEN 400 AND 599
