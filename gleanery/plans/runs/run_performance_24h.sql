SELECT avg(restaurants_found) AS avg_restaurants, avg(duration_seconds) AS avg_duration, count(*) AS total_scrapes
FROM scraping_logs
WHERE status = 'completed' AND started_at > TIMESTAMPTZ '2025-03-30 00:00:00+00'
