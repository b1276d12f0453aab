SELECT call_id, refusal IS NULL AS accepted, refusal AS error, if(accepted, url, NULL) AS url,
       if(accepted, path, NULL) AS city_path, if(accepted, city, NULL) AS city_name,
       if(accepted, state, NULL) AS state_name
FROM (
    SELECT *,
           if(full_path <> '', full_path,
              replace(trim(regexp_replace(url, '^https://directory\.example', ''), '/'), '/', '|')) AS path,
           CASE WHEN coalesce(len(json_keys(request)), 0) = 0 THEN 'No JSON data provided'
                WHEN coalesce(url, '') = '' THEN 'Missing required parameter: url'
                WHEN path = '' THEN 'Could not extract city path from URL' END AS refusal
    FROM ({{parsed_calls}})
)
