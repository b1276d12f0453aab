WITH latest AS (
    SELECT * FROM scraped_venues WHERE venue_id <> ''
    QUALIFY run_id = first_value(run_id) OVER (PARTITION BY city_path ORDER BY scraped_at DESC, record_id DESC)
), scraped AS (
    SELECT city_path, venue_id, name, type, nullif(price_range, '') AS price FROM latest
    QUALIFY row_number() OVER (PARTITION BY city_path, venue_id ORDER BY scraped_at DESC, record_id DESC) = 1
), kept AS (
    SELECT path AS city_path, venue_id, name, type, nullif(price_range, '') AS price
    FROM ({{restaurant_paths}}) WHERE path IN (SELECT city_path FROM latest)
)
SELECT city_path, venue_id,
       CASE WHEN o.venue_id IS NULL THEN 'new' WHEN n.venue_id IS NULL THEN 'gone' ELSE 'changed' END AS change,
       [field FOR field IN [if(o.name IS DISTINCT FROM n.name, 'name', NULL),
                            if(o.type IS DISTINCT FROM n.type, 'type', NULL),
                            if(o.price IS DISTINCT FROM n.price, 'price_range', NULL)]
        IF field IS NOT NULL AND change = 'changed'] AS changed_fields,
       o.price AS old_price, n.price AS new_price
FROM scraped n
FULL JOIN kept o USING (city_path, venue_id)
WHERE change <> 'changed' OR len(changed_fields) > 0
