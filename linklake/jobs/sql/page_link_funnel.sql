WITH classes AS (
  SELECT page_id,
         CASE WHEN href IS NULL THEN 'no_href' WHEN name = '' THEN 'empty_label'
              WHEN link_id > 1000 THEN 'beyond_range'
              WHEN row_number() OVER (PARTITION BY page_id, name, href IS NULL ORDER BY link_id) > 1
              THEN 'repeated' ELSE 'selected' END AS class
  FROM (SELECT *, ${trimmed_label} AS name FROM (${captured_anchors}))
)
SELECT page_id, url, count(class) AS anchors,
       count(class) FILTER (class = 'no_href') AS no_href,
       count(class) FILTER (class = 'empty_label') AS empty_label,
       count(class) FILTER (class = 'beyond_range') AS beyond_range,
       count(class) FILTER (class = 'repeated') AS repeated,
       count(class) FILTER (class = 'selected') AS selected
FROM (SELECT DISTINCT page_id, url FROM page_captures) LEFT JOIN classes USING (page_id)
GROUP BY ALL
