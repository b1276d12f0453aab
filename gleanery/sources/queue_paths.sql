-- The queue, with each city's canonical path.
SELECT *, trim(regexp_replace(replace(url, '|', '/'), '^https://directory\.example', ''), '/') AS path
FROM city_queue
