SELECT page_id, link_id, name, url FROM (${captured_links})
