-- The scraped records that the venue table accepts, in its types and with its defaults.
SELECT record_id, venue_id, name, type, try_cast(rating::VARCHAR AS DECIMAL(2, 1)) AS rating,
       coalesce(review_count, 0) AS review_count, address,
       try_cast(latitude::VARCHAR AS DECIMAL(10, 8)) AS latitude,
       try_cast(longitude::VARCHAR AS DECIMAL(11, 8)) AS longitude,
       phone, website, cuisine_tags, nullif(price_range, '') AS price_range, features, city_path, city_name,
       state_name, coalesce(country_code, 'US') AS country_code, scraped_at, coalesce(page_number, 1) AS page_number
FROM scraped_venues v
WHERE venue_id <> '' AND name IS NOT NULL AND city_name IS NOT NULL AND state_name IS NOT NULL
  AND type IN ('vegan', 'vegetarian', 'veg-options', 'veg-friendly')
  AND regexp_full_match(coalesce(v.price_range, ''), '\${0,4}')
  AND abs(coalesce(v.rating, 0)) < 9.95::DOUBLE
  AND abs(coalesce(v.latitude, 0)) < 99.999999995::DOUBLE
  AND abs(coalesce(v.longitude, 0)) < 999.999999995::DOUBLE
