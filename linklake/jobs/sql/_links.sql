-- The links of `source_pages`.
SELECT *,
       CASE WHEN starts_with(href, '\') THEN base || replace(href, '\', '/')
            WHEN starts_with(href, 'http') THEN href
            ELSE base || '/' || href END AS url,
       CASE WHEN starts_with(href, '\') THEN 'backslash'
            WHEN starts_with(href, 'http') THEN 'absolute'
            WHEN starts_with(href, '/') THEN 'rooted'
            ELSE 'relative' END AS form
FROM (SELECT *, ${trimmed_label} AS name FROM (${anchors}))
WHERE href IS NOT NULL AND name <> ''
