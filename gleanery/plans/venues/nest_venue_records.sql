SELECT record_id, venue_id, trimmed AS name, rating, review_count,
       {full_address: nullif(address, ''), city: nullif(city_name, ''), state: nullif(state_name, ''),
        country: nullif(country_code, '')} AS address,
       if(located, {latitude: try_cast(latitude::VARCHAR AS DECIMAL(9, 6))::DOUBLE,
                    longitude: try_cast(longitude::VARCHAR AS DECIMAL(9, 6))::DOUBLE}, NULL) AS coordinates,
       {phone: nullif(phone, ''), website: nullif(website, '')} AS contact, coalesce(features, []) AS features
FROM (
    SELECT DISTINCT *, regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed,
           latitude IS NOT NULL AND longitude IS NOT NULL AS located
    FROM scraped_venues
)
WHERE trimmed <> '' AND coalesce(rating, 0) BETWEEN 0 AND 5 AND coalesce(review_count, 0) >= 0
  AND (NOT located OR (abs(latitude) <= 90 AND abs(longitude) <= 180))
