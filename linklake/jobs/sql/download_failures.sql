WITH links AS (${feed_links}), tried AS (
  SELECT name, asked.url,
         CASE WHEN staging_path IS NULL THEN 'skipped' ELSE ${request_error} END AS failure
  FROM (${registered}) asked LEFT JOIN web_responses r ON r.url = asked.url
)
SELECT ${host} AS host, split_part(failure, ':', 1) AS cause, count(*) AS n_files,
       min(name) AS first_name, arg_min(failure, name) AS first_error
FROM tried WHERE failure IS NOT NULL GROUP BY ALL
