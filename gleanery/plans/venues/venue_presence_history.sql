WITH records AS (SELECT * FROM scraped_venues WHERE venue_id <> ''),
runs AS (SELECT city_path, run_id, min(scraped_at) AS started_at FROM records GROUP BY ALL),
sightings AS (
    SELECT city_path, run_id, venue_id, nullif(last(price_range ORDER BY scraped_at, record_id), '') AS price, 1 AS seen
    FROM records GROUP BY city_path, run_id, venue_id
)
SELECT city_path, run_id, venue_id,
       CASE WHEN row_number() OVER history = 1 THEN NULL
            WHEN seen IS NULL THEN if(lag(seen) OVER history = 1, 'closed', NULL)
            WHEN count(seen) OVER history = 1 THEN 'added'
            WHEN lag(seen) OVER history IS NULL THEN 'reopened'
            WHEN lag(price) OVER history <> price THEN 'price_changed' END AS event,
       lag(price) OVER history AS old_price, price AS new_price
FROM runs
JOIN (SELECT DISTINCT city_path, venue_id FROM records) USING (city_path)
LEFT JOIN sightings USING (city_path, run_id, venue_id)
WINDOW history AS (PARTITION BY city_path, venue_id ORDER BY started_at, run_id)
QUALIFY event IS NOT NULL
