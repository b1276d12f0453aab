-- The typed lines of the JSON-lines log that have a time and a city.
SELECT * FROM (
    SELECT line_no, line_text,
           try_cast(regexp_extract(j ->> 'timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)$')
                    AS TIMESTAMPTZ) AS logged_at,
           if(json_type(j, 'city') = 'VARCHAR', j ->> 'city', NULL) AS city,
           if(json_type(j, 'state') = 'VARCHAR', j ->> 'state', NULL) AS state,
           if(json_type(j, 'full_path') = 'VARCHAR', j ->> 'full_path', NULL) AS full_path,
           json_extract(j, 'success')::VARCHAR IS NOT DISTINCT FROM 'true' AS success,
           if(json_type(j, 'restaurants_found') LIKE '%BIGINT', try_cast(j ->> 'restaurants_found' AS INTEGER), NULL)
               AS restaurants_found,
           if(json_type(j, 'pages_scraped') LIKE '%BIGINT', try_cast(j ->> 'pages_scraped' AS INTEGER), NULL)
               AS pages_scraped,
           if(json_type(j, 'error') = 'VARCHAR', j ->> 'error', NULL) AS error
    FROM (SELECT *, try_cast(line_text AS JSON) AS j FROM run_log_lines)
)
WHERE logged_at IS NOT NULL AND full_path IS NOT NULL
