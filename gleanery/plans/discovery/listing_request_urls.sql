SELECT id, page::INTEGER AS page_number, path,
       'https://directory.example/ajax/views/city/venues/' || url_encode(replace(path, '/', '|'))
           || if(page > 1, '?page=' || page, '') AS request_url,
       EXISTS (SELECT 1 FROM listing_responses r WHERE r.city_path = path AND r.page_number = page) AS landed
FROM (
    SELECT id, path, unnest(generate_series(1, greatest(1, least(20, ceil(entries / 10)))::BIGINT)) AS page
    FROM ({{queue_paths}})
)
