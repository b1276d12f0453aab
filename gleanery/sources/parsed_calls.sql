-- Each call once, with the fields of its request and the outcome in its result.
SELECT call_id, called_at, finished_at, request, result, succeeded,
       if(json_type(request, 'url') = 'VARCHAR', request ->> 'url', NULL) AS url,
       if(json_type(request, 'full_path') = 'VARCHAR', request ->> 'full_path', NULL) AS full_path,
       if(json_type(request, 'city') = 'VARCHAR', request ->> 'city', 'Unknown') AS city,
       if(json_type(request, 'state') = 'VARCHAR', request ->> 'state', 'Unknown') AS state,
       CASE WHEN NOT succeeded THEN '0'
            WHEN json_type(result, '$.summary.total_restaurants') LIKE '%BIGINT'
                THEN result ->> '$.summary.total_restaurants'
            WHEN json_type(result, 'total_restaurants') LIKE '%BIGINT' THEN result ->> 'total_restaurants'
            ELSE '0' END::INTEGER AS restaurants_found,
       CASE WHEN NOT succeeded THEN '0'
            WHEN json_type(result, '$.summary.pages_scraped') LIKE '%BIGINT' THEN result ->> '$.summary.pages_scraped'
            WHEN json_type(result, 'pages_scraped') LIKE '%BIGINT' THEN result ->> 'pages_scraped'
            ELSE '0' END::INTEGER AS pages_scraped,
       if(NOT succeeded AND json_type(result, 'error') = 'VARCHAR', result ->> 'error', NULL) AS error,
       trunc((epoch_us(finished_at) - epoch_us(called_at)) / 1000000)::INTEGER AS duration_seconds
FROM (
    SELECT DISTINCT call_id, called_at, finished_at, try_cast(request_json AS JSON) AS request,
           try_cast(result_json AS JSON) AS result,
           json_extract(result, 'success')::VARCHAR IS NOT DISTINCT FROM 'true' AS succeeded
    FROM scrape_calls
)
