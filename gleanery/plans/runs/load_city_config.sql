WITH config AS (SELECT config_json AS j FROM city_config WHERE file_name = 'cities.json'),
regions AS (SELECT unnest(json_keys(j, 'regions')) AS region,
    unnest(json_extract(j, '$.regions.*')) AS members FROM config)
SELECT city, url,
       list_sort(ARRAY(SELECT region FROM regions WHERE list_contains(members ->> '$[*]', city))) AS regions,
       list_contains((SELECT j ->> '$.priority_cities[*]' FROM config), city) AS is_priority,
       list_contains((SELECT j ->> '$.test_cities[*]' FROM config), city) AS is_test
FROM ({{configured_cities}})
