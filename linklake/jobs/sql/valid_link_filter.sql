SELECT page_id, link_id, name, href FROM (${captured_links})
