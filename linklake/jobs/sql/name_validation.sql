SELECT name,
       CASE WHEN length(name) > 255 THEN 'too_long'
            WHEN name IN ('', '.', '..') THEN 'no_name'
            WHEN regexp_matches(name, '[/\\\x00]') THEN 'bad_character'
            ELSE 'too_many_bytes' END AS reason,
       count(DISTINCT (scrape_id, link_id)) AS n_links,
       arg_min(url, (scrape_id, link_id)) AS url
FROM link_feed WHERE NOT ${safe_name} GROUP BY name
