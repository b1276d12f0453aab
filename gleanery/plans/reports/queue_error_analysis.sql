SELECT row_number() OVER (ORDER BY count(*) DESC, error_message NULLS LAST)::INTEGER AS position, error_message,
       count(*) AS error_count
FROM city_queue
WHERE trigger_status = 'error'
GROUP BY error_message
