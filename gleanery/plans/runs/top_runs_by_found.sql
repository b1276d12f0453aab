SELECT row_number() OVER (ORDER BY restaurants_found DESC NULLS LAST, id)::INTEGER AS position,
       id, city_name, state_name, restaurants_found, duration_seconds
FROM scraping_logs
WHERE status = 'completed'
QUALIFY position <= 10
