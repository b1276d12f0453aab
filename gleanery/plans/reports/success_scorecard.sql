SELECT 'completion_rate' AS metric, avg(if(trigger_status = 'completed', 100, 0)) AS value,
       coalesce(value > 95, false) AS goal_met
FROM city_queue
UNION ALL
SELECT 'coordinate_rate', avg(if(latitude + longitude IS NULL, 0, 100)) AS value, coalesce(value > 90, false)
FROM restaurants
UNION ALL
SELECT 'error_rate', avg(if(status = 'error', 100, 0)) AS value, coalesce(value < 5, false)
FROM scraping_logs WHERE status IN ('completed', 'error')
UNION ALL
SELECT 'minutes_per_city', avg(duration_seconds) / 60 AS value, coalesce(value <= 3, false)
FROM scraping_logs WHERE status = 'completed'
