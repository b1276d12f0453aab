SELECT *, 'ready' AS trigger_status, NULL::TIMESTAMPTZ AS last_scraped,
       CASE WHEN entries >= 500 THEN 'high' WHEN entries >= 100 THEN 'medium' ELSE 'low' END AS scrape_priority,
       NULL::INTEGER AS restaurants_found, NULL::VARCHAR AS last_error, 0 AS retry_count,
       TIMESTAMPTZ '2025-03-31 00:00:00+00' AS created_at
FROM ({{sound_listings}})
