SELECT to_timestamp(pane * 600) AS window_start, to_timestamp(pane * 600 + 86400) AS window_end, count(*) AS scrapes,
       count(*) FILTER (status IN ('completed', 'error')) AS runs, count(*) FILTER (status = 'error') AS errors,
       avg(duration_seconds) FILTER (status = 'completed') AS avg_duration_seconds,
       avg(restaurants_found) FILTER (status = 'completed') AS avg_restaurants
FROM (
    SELECT status, duration_seconds, restaurants_found, epoch_us(started_at) // 600000000 - unnest(range(144)) AS pane
    FROM scraping_logs
    WHERE started_at IS NOT NULL
)
GROUP BY pane
