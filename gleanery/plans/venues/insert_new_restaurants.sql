SELECT * EXCLUDE (id, created_at, updated_at), 'kept' AS action FROM restaurants
UNION ALL
SELECT * EXCLUDE (record_id), 'inserted' FROM ({{fitting_records}})
WHERE venue_id NOT IN (SELECT venue_id FROM restaurants)
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY scraped_at, record_id) = 1
