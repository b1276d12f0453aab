SELECT id, full_path, if(retry_count >= 3, 'skip', 'pending') AS trigger_status, error_message, retry_count,
       last_scraped, TIMESTAMPTZ '2025-03-31 00:00:00+00' AS updated_at
FROM city_queue q
WHERE q.trigger_status = 'error'
  AND (retry_count >= 3 OR q.updated_at IS NULL
       OR q.updated_at + to_seconds(if(retry_count = 2, 2, 1)) <= TIMESTAMPTZ '2025-03-31 00:00:00+00')
