SELECT id, coalesce(array_to_string(segments, '/'), '') AS path,
       coalesce(array_to_string(segments, '|'), '') AS pipe_path, coalesce(segments[1], 'unknown') AS top_region,
       coalesce(titles[-1], 'Unknown') AS city_name, coalesce(titles[-2], 'Unknown') AS state_name
FROM (
    SELECT id, regexp_extract_all(regexp_replace(url, '^https://directory\.example', ''), '[^/|]+') AS segments,
           [array_to_string([upper(w[1]) || lower(w[2:])
               FOR w IN regexp_extract_all(replace(s, '_', ' '), '\pL+|\PL+')], '')
            FOR s IN segments] AS titles
    FROM city_queue
)
