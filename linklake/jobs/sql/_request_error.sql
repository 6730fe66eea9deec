-- Why a request fails that was left-joined to `web_responses r`; null if it succeeds.
CASE WHEN r.url IS NULL THEN 'unrecorded: no such address'
     WHEN r.error IS NOT NULL THEN 'transport: ' || r.error
     WHEN r.http_status IS NULL THEN 'transport: no status'
     WHEN r.http_status BETWEEN 400 AND 499 THEN 'client: HTTP ' || r.http_status
     WHEN r.http_status BETWEEN 500 AND 599 THEN 'server: HTTP ' || r.http_status END
