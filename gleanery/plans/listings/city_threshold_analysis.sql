WITH samples AS (
    SELECT city_path, markup FROM ({{unwrapped_responses}})
    WHERE outcome = 'usable' AND page_number = 1
    QUALIFY row_number() OVER (PARTITION BY city_path ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT line_no, city, state, full_path, entries AS total_available,
       CASE WHEN entries < 30 THEN 2 WHEN entries > 200 THEN 8 ELSE 5 END AS min_review_threshold,
       CASE WHEN entries < 30 THEN least(entries, 20) WHEN entries > 200 THEN 100 ELSE 50 END AS max_restaurants,
       coalesce(left(markup, 500), 'No data') AS sample_data,
       format('For {} with {} listings, using threshold of {} reviews and max {} restaurants',
              city, entries, min_review_threshold, max_restaurants) AS reasoning
FROM ({{sound_listings}}) l
LEFT JOIN samples s ON s.city_path = l.full_path
