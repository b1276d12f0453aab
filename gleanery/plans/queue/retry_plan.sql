SELECT id, city, state, error_message, retry_count, if(retry_count >= 3, 'skip', 'retry') AS decision,
       CASE WHEN retry_count >= 3 THEN NULL WHEN retry_count = 2 THEN 2000 ELSE 1000 END AS delay_ms,
       updated_at + to_milliseconds(delay_ms) AS next_attempt_at
FROM city_queue
WHERE trigger_status = 'error'
