WITH keys AS (
    SELECT DISTINCT lookup_key,
           trim(regexp_replace(replace(lookup_key, '|', '/'), '^https://directory\.example', ''), '/') AS key_path
    FROM (SELECT unnest([url, full_path]) AS lookup_key FROM ({{parsed_calls}}))
    WHERE lookup_key <> ''
), queued AS (
    SELECT * FROM keys JOIN ({{queue_paths}}) ON full_path = lookup_key
    UNION
    SELECT * FROM keys JOIN ({{queue_paths}}) ON path = key_path
)
SELECT lookup_key, 'city_queue' AS source, id AS row_id, city AS name, trigger_status AS label, updated_at AS changed_at
FROM queued
UNION
SELECT lookup_key, 'restaurants', r.id, r.name, r.type, r.updated_at
FROM queued JOIN ({{restaurant_paths}}) r USING (path)
UNION
SELECT lookup_key, 'scraping_logs', l.id, l.city_name, l.status, l.started_at
FROM queued JOIN scraping_logs l ON l.city_path = queued.full_path
