-- The result when all records arrive in one batch.
SELECT venue_id, record_id, name, city_path, scraped_at
FROM scraped_venues
WHERE venue_id <> ''
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY scraped_at, record_id) = 1
