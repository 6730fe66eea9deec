SELECT page_id, link_id, href, label FROM (${captured_anchors})
