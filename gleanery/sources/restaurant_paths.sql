-- The stored venues, with their city's canonical path.
SELECT *, trim(regexp_replace(replace(city_path, '|', '/'), '^https://directory\.example', ''), '/') AS path
FROM restaurants
