WITH lists AS (
    SELECT unnest(['test', 'priority', 'all', 'custom']) AS mode,
           unnest([config_json ->> '$.test_cities[*]', config_json ->> '$.priority_cities[*]',
                   json_keys(config_json, 'cities'), ['Port Quillon', 'dravenmoor', 'São Verdim', 'Nowhere']]) AS list
    FROM city_config
    WHERE file_name = 'cities.json'
), chosen AS (
    SELECT DISTINCT mode, city, list_position(list, city) AS place FROM (SELECT *, unnest(list) AS city FROM lists)
), last_calls AS (
    SELECT url, last(succeeded ORDER BY called_at, call_id) AS succeeded FROM ({{parsed_calls}}) GROUP BY url
)
SELECT mode, city, url,
       if(url IS NULL, NULL, (row_number() OVER (PARTITION BY mode, url IS NULL ORDER BY place) + 2) // 3)::INTEGER
           AS batch_no,
       CASE WHEN url IS NULL THEN 'unknown' WHEN succeeded THEN 'succeeded' WHEN NOT succeeded THEN 'failed'
            ELSE 'not_run' END AS outcome
FROM chosen
LEFT JOIN ({{configured_cities}}) USING (city)
LEFT JOIN last_calls USING (url)
