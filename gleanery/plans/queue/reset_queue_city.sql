SELECT id, state, city, if(city = 'Dravenmoor', 'pending', trigger_status) AS trigger_status,
       if(city = 'Dravenmoor', 0, retry_count) AS retry_count, error_message, last_scraped,
       city = 'Dravenmoor' AS was_reset
FROM city_queue
