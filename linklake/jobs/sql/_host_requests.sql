SELECT DISTINCT * FROM transfer_log WHERE step IN ('page', 'download') AND host IS NOT NULL
