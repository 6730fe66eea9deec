-- The captured links within the collected range, with their place in the order of registration.
SELECT name, url, (page_id, link_id) AS place
FROM (${captured_links}) WHERE link_id BETWEEN 1 AND 1000
