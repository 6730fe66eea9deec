WITH source_pages AS MATERIALIZED (${watched_pages}), links AS (
  SELECT watch_id, name, link_id BETWEEN start_id AND end_id AS selected,
         min(watch_id) FILTER (selected) OVER (PARTITION BY name) AS owner
  FROM (${links})
), counts AS (
  SELECT watch_id, url, coalesce(start_id, 1) > coalesce(end_id, 1000) AS is_reversed,
         count(name) AS n_links, count(name) FILTER (selected) AS n_selected,
         count(DISTINCT name) FILTER (owner = watch_id) AS n_own_names
  FROM watch_list LEFT JOIN links USING (watch_id) GROUP BY ALL
)
SELECT watch_id, url,
       CASE WHEN watch_id NOT IN (SELECT watch_id FROM source_pages) THEN 'unreachable'
            WHEN n_links = 0 THEN 'no_links'
            WHEN is_reversed THEN 'reversed_range'
            WHEN n_selected = 0 THEN 'nothing_in_range'
            WHEN n_own_names = 0 THEN 'redundant'
            ELSE 'useful' END AS finding,
       n_links, n_selected, n_own_names
FROM counts
