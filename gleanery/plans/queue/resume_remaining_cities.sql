SELECT q.id, full_path, url, trigger_status, count(*) FILTER (status = 'started') AS starts,
       count(*) FILTER (status = 'error') AS errors
FROM city_queue q
LEFT JOIN scraping_logs l ON l.city_path = q.full_path
WHERE trigger_status <> 'skip'
GROUP BY ALL
HAVING count(*) FILTER (status = 'completed') = 0
