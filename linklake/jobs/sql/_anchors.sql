-- The anchors of `source_pages`. This covers the markup of ordinary listing pages: an anchor ends
-- at its own end tag or at that of a block, and entities are numeric or among those listed.
WITH marked AS (
  SELECT * EXCLUDE (html), regexp_extract_all(
    regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g'),
    '(?is)<a(?:\s(?:"[^"]*"|''[^'']*''|[^>])*)?>.*?(?:</(?:a|td|li|div|p|body)>|$)') AS elements
  FROM source_pages
), elements AS (
  SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS link_id,
         unnest(elements) AS element
  FROM marked
), parts AS (
  SELECT * EXCLUDE (element),
         regexp_extract_all(regexp_extract(element, '^<(?:"[^"]*"|''[^'']*''|[^>])*>'),
                            '(?i)\shref(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?')[-1]
           AS attribute,
         regexp_replace(element, '<(?:"[^"]*"|''[^'']*''|[^>])*>', '', 'g') AS content
  FROM elements
), decoded AS (
  SELECT * EXCLUDE (attribute, content), [
    CASE WHEN raw = '' THEN '' ELSE array_to_string([
      CASE WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
           ELSE coalesce(MAP {'&amp;': '&', '&quot;': '"', '&lt;': '<', '&gt;': '>',
                              '&nbsp;': chr(160), '&iacute;': 'í'}[piece], piece) END
      FOR piece IN regexp_extract_all(raw, '&#\d+;|&\w+;|[^&]+|&')], '') END
    FOR raw IN [
      regexp_replace(attribute, '(?is)^\shref(?:\s*=\s*(?:"(.*)"|''(.*)''|(.*)))?$', '\1\2\3'),
      content]] AS texts
  FROM parts
)
SELECT * EXCLUDE (texts), texts[1] AS href, texts[2] AS label FROM decoded
