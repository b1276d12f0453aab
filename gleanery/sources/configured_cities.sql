-- The configured cities in document order.
SELECT unnest(json_keys(config_json, 'cities')) AS city, unnest(config_json ->> '$.cities.*') AS url
FROM city_config
WHERE file_name = 'cities.json'
