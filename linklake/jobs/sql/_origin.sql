-- The scheme and authority of `url`.
regexp_replace(url, '(?s)^(.*?://[^/?#]*).*', '\1')
