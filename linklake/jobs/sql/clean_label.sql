SELECT page_id, link_id, label, ${trimmed_label} AS name FROM (${captured_anchors})
