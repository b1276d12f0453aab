(UNPIVOT (
    SELECT 'restaurants' AS table_name,
           count(*) - count(COLUMNS('^(id|name|city_name|state_name|city_path|country_code)$')),
           count(*) - count(nullif(venue_id, '')) AS venue_id,
           count(*) - count(*) FILTER (type IN ('vegan', 'vegetarian', 'veg-options', 'veg-friendly')) AS type,
           count(*) FILTER (abs(rating) >= 10) AS rating, count(*) FILTER (abs(latitude) >= 100) AS latitude,
           count(*) FILTER (abs(longitude) >= 1000) AS longitude,
           count(*) FILTER (NOT regexp_full_match(price_range, '\${0,4}')) AS price_range,
           count(id) - count(DISTINCT id) AS unique_id, count(venue_id) - count(DISTINCT venue_id) AS unique_venue_id
    FROM restaurants
) ON * EXCLUDE (table_name) INTO NAME rule VALUE violations)
UNION ALL
(UNPIVOT (
    SELECT 'city_queue' AS table_name, count(*) - count(COLUMNS('^(id|state|city|entries|full_path|url)$')),
           count(*) - count(*) FILTER (trigger_status IN ('pending', 'running', 'completed', 'error', 'skip'))
               AS trigger_status,
           count(*) - count(*) FILTER (scrape_priority IN ('high', 'medium', 'low')) AS scrape_priority,
           count(id) - count(DISTINCT id) AS unique_id, count(full_path) - count(DISTINCT full_path) AS unique_full_path
    FROM city_queue
) ON * EXCLUDE (table_name) INTO NAME rule VALUE violations)
UNION ALL
(UNPIVOT (
    SELECT 'scraping_logs' AS table_name, count(*) - count(COLUMNS('^(id|city_path|city_name|state_name)$')),
           count(*) - count(*) FILTER (status IN ('started', 'completed', 'error')) AS status,
           count(id) - count(DISTINCT id) AS unique_id
    FROM scraping_logs
) ON * EXCLUDE (table_name) INTO NAME rule VALUE violations)
