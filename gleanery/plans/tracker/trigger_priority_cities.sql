SELECT row_no, city, if(triggered, 'pending', trigger_status) AS trigger_status,
       if(triggered, 'high', scrape_priority) AS scrape_priority, retry_count, triggered
FROM (
    SELECT *, coalesce(city IN (
        SELECT unnest(config_json ->> '$.priority_cities[*]') FROM city_config WHERE file_name = 'cities.json'
    ), false) AS triggered
    FROM city_tracker
)
