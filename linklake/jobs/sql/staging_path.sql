SELECT DISTINCT name, CASE WHEN ${safe_name} THEN 'staging/' || name END AS staging_path
FROM link_feed
