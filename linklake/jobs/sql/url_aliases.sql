WITH links AS (${feed_links}), aliased AS (
  SELECT url, count(DISTINCT name) AS n_names, arg_min(name, place) AS first_name
  FROM links GROUP BY url HAVING n_names > 1
)
SELECT url, name, n_names, first_name, count(*) AS n_links
FROM links JOIN aliased USING (url) GROUP BY ALL
