WITH source_pages AS (${captured_pages}) SELECT * FROM (${anchors})
