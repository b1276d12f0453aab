WITH recent AS (SELECT * FROM scraping_logs WHERE started_at > TIMESTAMPTZ '2025-03-30 00:00:00+00')
SELECT * FROM (
    SELECT count(*) FILTER (trigger_status = 'pending') AS pending_cities,
           count(*) FILTER (trigger_status = 'running') AS running_cities,
           count(*) FILTER (trigger_status = 'completed') AS completed_cities,
           count(*) FILTER (trigger_status = 'error') AS error_cities
    FROM city_queue
) POSITIONAL JOIN (
    SELECT count(*) AS total_restaurants, count(*) FILTER (type = 'vegan') AS vegan_restaurants,
           count(*) FILTER (type = 'vegetarian') AS vegetarian_restaurants,
           count(*) FILTER (type IN ('veg-options', 'veg-friendly')) AS veg_friendly_restaurants
    FROM restaurants
) POSITIONAL JOIN (
    SELECT count(*) AS scrapes_last_24h, count(*) FILTER (status = 'error') AS errors_last_24h,
           avg(duration_seconds) FILTER (status = 'completed') AS avg_duration_seconds_24h
    FROM recent
) POSITIONAL JOIN (
    SELECT avg(restaurants_found) FILTER (status = 'completed') AS avg_restaurants_per_city,
           max(started_at) AS last_scrape_time
    FROM scraping_logs
)
