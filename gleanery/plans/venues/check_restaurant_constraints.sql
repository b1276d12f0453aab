SELECT record_id, venue_id, [rule FOR rule IN verdicts IF rule IS NOT NULL] AS violations, violations = [] AS valid
FROM (
    SELECT record_id, venue_id, [
        if(venue_id <> '', NULL, 'venue_id'),
        if(name IS NULL, 'name', NULL),
        if(type IN ('vegan', 'vegetarian', 'veg-options', 'veg-friendly'), NULL, 'type'),
        if(abs(rating) >= 9.95::DOUBLE, 'rating', NULL),
        if(abs(latitude) >= 99.999999995::DOUBLE, 'latitude', NULL),
        if(abs(longitude) >= 999.999999995::DOUBLE, 'longitude', NULL),
        if(NOT regexp_full_match(price_range, '\${0,4}'), 'price_range', NULL),
        if(city_name IS NULL, 'city_name', NULL),
        if(state_name IS NULL, 'state_name', NULL),
        if(venue_id <> '' AND record_id > min(record_id) OVER (PARTITION BY run_id, venue_id), 'duplicate', NULL)
    ] AS verdicts
    FROM (SELECT DISTINCT * FROM scraped_venues)
)
