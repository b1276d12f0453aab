WITH last_calls AS (
    SELECT * FROM ({{parsed_calls}})
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT row_no, t.full_path, call_id, if(succeeded, 'completed', 'error') AS trigger_status,
       TIMESTAMPTZ '2025-03-31 00:00:00+00' AS last_scraped, c.restaurants_found, pages_scraped,
       (SELECT count(*) FROM restaurants r
        WHERE succeeded AND list_contains(json_extract(result, '$.restaurants[*].venue_id'), to_json(r.venue_id))
       )::INTEGER AS known_venues,
       error AS last_error, if(succeeded, 0, coalesce(retry_count, 0) + 1) AS retry_count
FROM city_tracker t
JOIN last_calls c USING (url)
WHERE t.trigger_status = 'pending' AND url <> ''
