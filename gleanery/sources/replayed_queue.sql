-- The queue after all logged status changes.
SELECT q.id, q.full_path,
       coalesce(replace(last(l.status ORDER BY l.started_at, l.id), 'started', 'running'), q.trigger_status)
           AS trigger_status,
       coalesce(last(l.error_message ORDER BY l.started_at, l.id) FILTER (l.error_message IS NOT NULL), q.error_message)
           AS error_message,
       (q.retry_count + count(*) FILTER (l.status = 'error'))::INTEGER AS retry_count,
       coalesce(max(l.started_at) FILTER (l.status = 'completed'), q.last_scraped) AS last_scraped,
       coalesce(max(l.started_at), q.updated_at) AS updated_at
FROM city_queue q
LEFT JOIN scraping_logs l ON l.city_path = q.full_path AND l.started_at IS NOT NULL
GROUP BY q.id, q.full_path, q.trigger_status, q.error_message, q.retry_count, q.last_scraped, q.updated_at
