WITH calls AS (SELECT * FROM ({{parsed_calls}}) WHERE full_path <> '')
SELECT call_id, 'started' AS status, full_path AS city_path, city AS city_name, state AS state_name,
       0 AS restaurants_found, 0 AS pages_scraped, NULL AS error_message, called_at AS started_at,
       NULL AS completed_at, NULL AS duration_seconds
FROM calls
UNION ALL
SELECT call_id, if(succeeded, 'completed', 'error'), full_path, city, state, restaurants_found, pages_scraped, error,
       finished_at, finished_at, if(succeeded, duration_seconds, NULL)
FROM calls
WHERE finished_at IS NOT NULL
