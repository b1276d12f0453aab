WITH regions AS (
    SELECT unnest(json_keys(config_json, 'regions')) AS region,
           unnest(json_extract(config_json, '$.regions.*')) AS members
    FROM city_config WHERE file_name = 'cities.json'
), paths AS (
    SELECT DISTINCT region, trim(regexp_replace(replace(url, '|', '/'), '^https://directory\.example', ''), '/') AS path
    FROM regions LEFT JOIN ({{configured_cities}}) ON list_contains(members ->> '$[*]', city)
)
SELECT region, count(DISTINCT r.path) AS cities_with_venues, count(id) AS venues,
       count(*) FILTER (type = 'vegan') AS vegan_venues, avg(nullif(rating, 0)) AS avg_rating
FROM paths p
FULL JOIN ({{restaurant_paths}}) r ON p.path = r.path
GROUP BY region
