SELECT page_id, link_id, href, form, url FROM (${captured_links})
